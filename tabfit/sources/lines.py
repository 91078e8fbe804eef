"""Read text files as a table of numbered lines.

A line table has ``line_id`` (unique), ``file_id``, ``line_no`` (1-based within each file) and
``raw_line``. Line 1 is a file's header. A data line is any subsequent non-blank line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions.delimited import split_csv_line
from tabfit.functions.values import null_as_false, join_matching_names
from tabfit.operators.frames import require_columns
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index
from tabfit.tables.workspace import materialize

LINE_TYPES = {
    "line_id": "bigint",
    "file_id": "bigint",
    "line_no": "bigint",
    "raw_line": "string",
}

# A line_id packs the file index into the high bits and the line number into this many low bits.
_LINE_NO_BITS = 36


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as a line table that also has ``file_path``. Files are numbered by path.

    Large files are still read in parallel. Each task numbers the lines in its block, and cumulative
    line counts give each block's offset, so the IDs do not depend on how files were split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("raw_line"),
    )
    lines = materialize(lines, "lines")
    blocks = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("size"), F.min("read_no").alias("first_read_no")
    )
    files = with_row_index(
        blocks.select("file_path").distinct(), ["file_path"], "file_position"
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = blocks.join(files, "file_path").select(
        "file_path",
        "block",
        "file_position",
        (cumulative_size - F.col("size") - F.col("first_read_no") + 1).alias("shift"),
    )
    line_no = F.col("read_no") + F.col("shift")
    joined = lookup_join(
        lines, materialize(offsets, "blocks"), ["file_path", "block"], "read_no"
    )
    return joined.select(
        (F.shiftleft("file_position", _LINE_NO_BITS) + line_no).alias("line_id"),
        (F.col("file_position") + 1).alias("file_id"),
        line_no.alias("line_no"),
        "raw_line",
        "file_path",
    )


def is_header() -> Column:
    """Check whether a line is the first in its file."""
    return F.col("line_no") == 1


def is_data_line() -> Column:
    """Check whether a line follows the header and is neither empty nor all spaces."""
    return (F.col("line_no") > 1) & (F.trim("raw_line") != "")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and blank lines."""
    return lines.filter(is_data_line())


def detect_separator(header: Column) -> Column:
    """Return a file's separator: a semicolon if the header contains one, otherwise a comma."""
    return F.when(header.contains(";"), ";").otherwise(",")


def parse_file_headers(
    lines: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per file that has a header, with its separator ``sep`` and column ``names``."""
    return (
        lines.filter(is_header())
        .groupBy(*file_key)
        .agg(F.min_by("raw_line", "line_id").alias("raw_line"))
        .withColumn("sep", detect_separator(F.col("raw_line")))
        .select(*file_key, "sep", _split_by_separator().alias("names"))
    )


def split_data_lines(
    lines: DataFrame,
    headers: DataFrame,
    file_key: Sequence[str] = ("file_id",),
    how: str = "inner",
) -> DataFrame:
    """Join the data lines to ``headers`` and split each into ``fields`` on its file's ``sep``.

    Files without a header are dropped, or kept with a null ``sep`` if ``how="left"``.
    """
    joined = lookup_join(filter_data_lines(lines), headers, file_key, "line_id", how)
    return joined.withColumn("fields", _split_by_separator())


def get_most_common_header(
    lines: DataFrame, required: Sequence[str] = (), sep: str = ","
) -> list[str]:
    """Return the column names of the most common header, or an empty list if there are no headers.

    Raises an error identifying the file if a header has missing or misplaced ``required`` columns.
    """
    file_column = "file_path" if "file_path" in lines.columns else "file_id"
    headers = lines.filter(is_header()).groupBy(
        split_csv_line(F.col("raw_line"), sep).alias("names")
    )
    headers = headers.agg(F.count("*").alias("n"), F.min(file_column).alias("file"))
    most_common = headers.orderBy(F.desc("n"), "file").first()
    names = most_common.names if most_common else []
    require_columns(names, required)
    mismatches = join_matching_names(
        {n: ~null_as_false(F.get("names", names.index(n)) == n) for n in required}
    )
    if (
        invalid := headers.select("*", mismatches.alias("astray"))
        .filter("astray != ''")
        .first()
    ):
        raise ValueError(
            f"File {invalid.file} lacks or has moved: {invalid.astray}. Found: {', '.join(invalid.names)}"
        )
    return names


def _split_by_separator() -> Column:
    line = F.col("raw_line")
    return F.when(F.col("sep") == ";", split_csv_line(line, ";")).otherwise(
        split_csv_line(line, ",")
    )
