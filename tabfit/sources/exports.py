"""Loading, schema inference and field count audits for CSV exports given as a line table.

The separator is detected per file, and lines are validated to prevent silent column misalignment.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions.delimited import split_csv_line, field_at
from tabfit.functions.parsing import NON_FINITE_LITERALS, can_parse_as
from tabfit.functions.records import Record
from tabfit.functions.values import (
    format_error_message,
    with_pushdown_barrier,
    null_as_false,
    join_matching_names,
)
from tabfit.sources.lines import (
    parse_file_headers,
    is_data_line,
    is_header,
    detect_separator,
    split_data_lines,
)
from tabfit.sources.quarantine import Screened, get_lineage_columns
from tabfit.tables.workspace import materialize

NO_HEADER_REASON = "the file has no header"

# Inference picks the first type that can parse every value in a column. Each numeric type is a
# superset of the ones before it.
_NUMBER_TYPES = ("int", "bigint", "double")
_INFERRED_TYPES = (*_NUMBER_TYPES, "boolean", "string")


def load_export(
    lines: DataFrame,
    types: Mapping[str, str],
    table_dir: str,
    non_finite: Collection[str] = (),
    strict: bool = False,
) -> Screened:
    """Parse the lines and write both accepted and quarantined rows to the table in ``table_dir``.

    Rerunning overwrites the table. If ``strict``, any invalid line fails the load and leaves the
    table unchanged.
    """
    result = parse_export(lines, types, non_finite)
    return (result.strict() if strict else result).store(table_dir)


def parse_export(
    lines: DataFrame,
    types: Mapping[str, str],
    non_finite: Collection[str] = (),
    required: Collection[str] = (),
) -> Screened:
    """Apply ``cast_fields`` to the data lines of the files that have a header.

    A file's header, normalized to snake case, must have each ``required`` column at its declared
    position. Otherwise all its lines are quarantined, with the missing or misplaced columns listed.
    """
    header_names = F.transform(
        "names", lambda name: F.lower(F.regexp_replace(F.trim(name), r"\W+", "_"))
    )
    mismatches = {
        name: ~null_as_false(F.get(header_names, list(types).index(name)) == name)
        for name in required
    }
    error = format_error_message(
        "the header lacks or has moved", join_matching_names(mismatches)
    ).alias("header_fault")
    headers = materialize(
        parse_file_headers(lines).select("file_id", "sep", error), "headers"
    )
    return cast_fields(split_data_lines(lines, headers), types, non_finite, required)


def parse_by_name(
    lines: DataFrame, types: Mapping[str, str]
) -> tuple[Screened, DataFrame]:
    """Select columns by exact name from each file's header, regardless of position.

    Returns the parsed data lines, and the files rejected for missing or duplicate column names
    with their ``reason``. A line is accepted if its field count matches the header and every
    selected column has a value of the declared type.
    """

    def count_matches(name: str) -> Column:
        return F.size("names") - F.size(F.array_remove("names", name))

    missing_error = format_error_message(
        "the header lacks",
        join_matching_names({n: count_matches(n) == 0 for n in types}),
    )
    duplicate_error = format_error_message(
        "the header repeats",
        join_matching_names({n: count_matches(n) > 1 for n in types}),
    )
    file_key = [name for name in ("file_id", "file_path") if name in lines.columns]
    headers = parse_file_headers(lines, file_key).select(
        *file_key,
        "sep",
        F.size("names").alias("width"),
        F.array(*(F.array_position("names", n).cast("int") - 1 for n in types)).alias(
            "places"
        ),
        F.nullif(F.concat_ws("; ", missing_error, duplicate_error), F.lit("")).alias(
            "header_fault"
        ),
    )
    headers = materialize(headers, "headers")
    rejected_files = headers.select(
        *file_key, F.col("header_fault").alias("reason")
    ).dropna()
    selected_fields = F.transform("places", lambda position: F.get("fields", position))
    split_lines = split_data_lines(lines, headers.drop("file_path")).withColumn(
        "picked", selected_fields
    )
    return (
        _validate_lines(
            split_lines, Record(F.col("picked"), types, types), F.col("width")
        ),
        rejected_files,
    )


def cast_fields(
    split_lines: DataFrame,
    types: Mapping[str, str],
    non_finite: Collection[str] = (),
    required: Collection[str] = (),
) -> Screened:
    """Cast ``fields`` to ``types``, quarantining lines with a wrong field count or invalid value.

    An empty field becomes null, or is an error if it is ``required``. Double columns also accept
    the ``non_finite`` literals.
    """
    record = Record(F.col("fields"), types, required, non_finite)
    return _validate_lines(split_lines, record, F.lit(len(types)))


def parse_as_text(
    lines: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = ("line_id",),
    sep: str = ",",
) -> DataFrame:
    """Return the ``keep`` columns and leading fields, as strings, of all lines, even malformed ones.

    Missing and empty fields are null. ``malformed`` flags lines with an unexpected field count.
    """
    return lines.withColumn("fields", split_csv_line(F.col("raw_line"), sep)).select(
        *keep,
        *[
            field_at(F.col("fields"), position).alias(name)
            for position, name in enumerate(names)
        ],
        (F.size("fields") != len(names)).alias("malformed"),
    )


def audit_field_counts(
    lines: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """For each file with a header, count the data lines with fewer or more fields than the header.

    A file is ``shifted`` if most of its lines have exactly one extra field. This indicates an
    unnamed leading row number, which a permissive reader would load into the first named column.

    The input is scanned once. Lines are aggregated by their field counts under both separators,
    reducing a file of any size to a few rows before its header determines which count applies.
    """
    line = F.col("raw_line")
    width_counts = (
        lines.filter(is_header() | is_data_line())
        .groupBy(
            *file_key,
            F.when(is_header(), detect_separator(line)).alias("own_sep"),
            F.size(split_csv_line(line, ",")).alias("comma_width"),
            F.size(split_csv_line(line, ";")).alias("semicolon_width"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(is_header(), F.col("line_id"))).alias("header"),
        )
    )
    width = F.when(F.col("sep") == ",", F.col("comma_width")).otherwise(
        F.col("semicolon_width")
    )
    width_diff = F.when(F.isnull("header"), width - F.col("header_fields"))

    def get_header_value(value: Column) -> Column:
        return F.min_by(value, "header").over(Window.partitionBy(*file_key))

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    n_lines = count_lines(width_diff.isNotNull())
    return (
        width_counts.withColumn("sep", get_header_value(F.col("own_sep")))
        .withColumn("header_fields", get_header_value(width))
        .filter(F.isnotnull("sep"))
        .groupBy(*file_key, "sep", "header_fields")
        .agg(
            n_lines.alias("n_lines"),
            count_lines(width_diff < 0).alias("n_narrower"),
            count_lines(width_diff > 0).alias("n_wider"),
            (2 * count_lines(width_diff == 1) > n_lines).alias("shifted"),
        )
    )


def infer_types(lines: DataFrame, group: str) -> DataFrame:
    """Infer the type of each named column within each ``group`` from all of its values.

    Only lines whose field count matches their header are used. A single incompatible value widens
    the type, and a column with no values is a string. To minimize the shuffle, lines carry a hash
    of their header instead of the header itself and are aggregated by hash and position.
    """
    file_key = [group, "file_id"]
    headers = parse_file_headers(lines, file_key).withColumns(
        {"layout": F.unhex(F.md5(F.to_json("names"))), "width": F.size("names")}
    )
    headers = materialize(headers, "headers")
    field = F.col("field")
    type_counts = (
        split_data_lines(lines, headers.drop("names"), file_key)
        .withColumn("fields", with_pushdown_barrier(F.col("fields")))
        .filter(F.size("fields") == F.col("width"))
        .select(group, "layout", F.posexplode("fields").alias("position", "field"))
        .groupBy(
            group,
            "layout",
            "position",
            F.when(field != "", _infer_type_index(field)).alias("type"),
        )
        .agg(F.count("*").alias("n"))
    )
    names = headers.select(group, "layout", "names").distinct()
    names = names.select(
        group, "layout", F.posexplode("names").alias("position", "column_name")
    )
    n = F.coalesce("n", F.lit(0))
    is_empty = F.col("type").isNull()
    return (
        names.join(type_counts, [group, "layout", "position"], "left")
        .groupBy(group, "column_name")
        .agg(
            (F.min("position") + 1).alias("column_no"),
            F.sum(F.when(is_empty, 0).otherwise(n)).alias("n_values"),
            F.sum(F.when(is_empty, n).otherwise(0)).alias("n_empty"),
            _common_type(F.min("type"), F.max("type")).alias("inferred_type"),
        )
    )


def _validate_lines(
    split_lines: DataFrame, record: Record, expected_width: Column
) -> Screened:
    """Quarantine invalid lines with their first error: header, then field count, then values."""
    width = F.size("fields")
    width_error = F.format_string("expected %d fields, found %d", expected_width, width)
    reason = F.coalesce(
        F.when(F.isnull("sep"), NO_HEADER_REASON),
        *({"header_fault"} & set(split_lines.columns)),
        F.when(width != expected_width, width_error),
        record.faults(),
    )
    values = record.columns(valid=F.isnull("reason"))
    typed_lines = split_lines.withColumn("reason", reason).select(
        *get_lineage_columns(split_lines), *values, "raw_line", "reason"
    )
    return Screened.by(typed_lines, F.col("reason"))


def _infer_type_index(field: Column) -> Column:
    """Return the index of the first type in ``_INFERRED_TYPES`` that can parse a non-empty field."""
    type_checks = [
        can_parse_as(field, data_type, NON_FINITE_LITERALS)
        for data_type in _INFERRED_TYPES
    ]
    return F.coalesce(
        *[F.when(can_parse, index) for index, can_parse in enumerate(type_checks)]
    )


def _common_type(narrowest: Column, widest: Column) -> Column:
    is_compatible = (narrowest == widest) | (widest < len(_NUMBER_TYPES))
    return F.when(is_compatible, F.lit(list(_INFERRED_TYPES))[widest]).otherwise(
        "string"
    )
