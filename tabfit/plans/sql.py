"""DuckDB SQL fragments shared by the per-dataset ``sql`` modules."""

from collections.abc import Iterable, Mapping

IS_DATA_LINE = "line_no > 1 AND trim(raw_line, ' ') <> ''"

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def format_each(template: str, names: Iterable[str], sep: str = ", ") -> str:
    """Format the template per name (``{0}``) and 1-based position (``{1}``); join the results."""
    return sep.join(
        template.format(name, position) for position, name in enumerate(names, start=1)
    )


def union_all(template: str, names: Iterable[str]) -> str:
    return format_each(template, names, "\nUNION ALL\n")


def hash_bucket(key: str) -> str:
    return f"(('0x' || md5('12345-' || {key})[:8])::BIGINT % 100)::INT"


def train_or_test(key: str) -> str:
    return f"if({hash_bucket(key)} < 70, 'train', 'test')"


def parsed(text: str, data_type: str, non_finite: Iterable[str] = ()) -> str:
    """Return SQL that casts ``text`` to ``data_type``, yielding null if it is empty or invalid."""
    cast_expr = f"TRY_CAST({text} AS {data_type})"
    type_checks = {
        "string": f"{text} <> ''",
        "int": f"regexp_full_match({text}, '{_INTEGER_PATTERN}')",
        "bigint": f"regexp_full_match({text}, '{_INTEGER_PATTERN}')",
        "boolean": f"lower({text}) IN ('true', 'false')",
        "double": f"regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr})"
        + "".join(f" OR {text} = '{literal}'" for literal in non_finite),
    }
    return f"(CASE WHEN {type_checks[data_type]} THEN {cast_expr} END)"


def typed_fields(
    types: Mapping[str, str], non_finite: Iterable[str] = ()
) -> dict[str, str]:
    """Map each column name to SQL that casts the element of ``fields`` at the same position."""
    return {
        name: parsed(f"fields[{position}]", data_type, non_finite)
        for position, (name, data_type) in enumerate(types.items(), start=1)
    }


def csv_fields(sep: str) -> str:
    """Return SQL that splits ``raw_line`` into a list of CSV fields; ``sep`` is an SQL expression."""
    token_pattern = (
        f"""{sep} || '(?:("(?:[^"]|"")*)[^' || {sep} || ']*|[^' || {sep} || ']*)'"""
    )
    return f"""list_transform(
        regexp_extract_all({sep} || raw_line, {token_pattern}),
        lambda token: if(
            token[2] = '"',
            replace(regexp_extract(token, '"((?:[^"]|"")*)', 1), '""', '"'),
            token[2:]))"""


def split_files_ctes(lines_query: str, file_key: str) -> str:
    """Build the ``headers`` and ``data`` CTEs, with each data line split into ``fields``."""
    return f"""
lines AS ({lines_query}),
separators AS (
    SELECT {file_key}, raw_line, if(contains(raw_line, ';'), ';', ',') AS sep
    FROM lines WHERE line_no = 1),
headers AS (SELECT {file_key}, sep, {csv_fields("sep")} AS names FROM separators),
data AS (
    SELECT {file_key}, line_id, names, {csv_fields("sep")} AS fields
    FROM lines JOIN headers USING ({file_key}) WHERE {IS_DATA_LINE})"""


def loaded_export_query(
    dataset: str, types: Mapping[str, str], non_finite: Iterable[str] = ()
) -> str:
    """Build a query that selects a dataset's exported lines that match its schema."""
    column_exprs = typed_fields(types, non_finite)
    return f"""
WITH {split_files_ctes(f"FROM export_lines WHERE dataset = '{dataset}'", "file_id")}
SELECT line_id, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())}
FROM data
WHERE len(fields) = {len(types)}
  AND {format_each("(fields[{1}] = '' OR {0} IS NOT NULL)", column_exprs.values(), " AND ")}
"""
