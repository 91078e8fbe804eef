"""Jobs that load financial documents as string columns to preserve leading zeros and whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.frames import top_n_rows
from tabfit.plans.catalog import FINDOC_LINES
from tabfit.plans.results import JobResult
from tabfit.sources.exports import parse_as_text
from tabfit.sources.lines import get_most_common_header, filter_data_lines

COLUMNS = (
    "id",
    "document_number",
    "document_type",
    "issue_date",
    "company_name",
    "description",
    "amount",
    "currency",
)
DOCUMENT_NUMBER_HEADER = "DOCUMENT_NUMBER"
PREVIEW_ROWS = 10


def preview_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse only the first ten data lines, in file order, into string columns."""
    sort_keys = ["file_id", "line_no", "line_id"]
    first_lines = top_n_rows(
        filter_data_lines(lines), PREVIEW_ROWS, sort_keys, "row_no"
    )
    return parse_as_text(first_lines, names, keep=["row_no", "line_id"]).drop(
        "malformed"
    )


def extract_document_numbers(lines: DataFrame) -> JobResult:
    """Extract each line's raw document number, using the most common header for column names."""
    column_names = get_most_common_header(lines, required=[DOCUMENT_NUMBER_HEADER])
    documents = parse_as_text(filter_data_lines(lines), column_names)
    document_numbers = documents.select(
        "line_id", F.col(DOCUMENT_NUMBER_HEADER).alias("document_number")
    )
    return JobResult(
        {"numbers": document_numbers, "preview": preview_lines(lines, column_names)}
    )


def findoc_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified document number from each data line."""
    return extract_document_numbers(FINDOC_LINES.table(spark, data_dir)).tables[
        "numbers"
    ]


def findoc_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse data lines into eight string columns, flagging lines with the wrong field count."""
    return parse_as_text(
        filter_data_lines(FINDOC_LINES.table(spark, data_dir)), COLUMNS
    )


def findoc_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten documents by file and line number, regardless of arrival order."""
    return preview_lines(FINDOC_LINES.table(spark, data_dir), COLUMNS)
