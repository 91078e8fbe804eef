"""DuckDB reference queries for the financial documents dataset."""

from tabfit.plans.findocs.jobs import COLUMNS
from tabfit.plans.sql import IS_DATA_LINE, csv_fields, format_each

_LINES = f"""(SELECT *, {csv_fields("','")} AS fields FROM findoc_lines WHERE {IS_DATA_LINE})"""
_TEXT_COLUMNS = format_each("nullif(fields[{1}], '') AS {0}", COLUMNS)

DOCUMENT_NUMBERS = (
    f"SELECT line_id, nullif(fields[2], '') AS document_number FROM {_LINES}"
)

TEXT_TABLE = (
    f"SELECT line_id, {_TEXT_COLUMNS}, len(fields) <> 8 AS malformed FROM {_LINES}"
)

FIRST_ROWS = f"""
SELECT (row_number() OVER (ORDER BY file_id, line_no, line_id))::INT AS row_no,
       line_id, {_TEXT_COLUMNS}
FROM {_LINES} QUALIFY row_no <= 10
"""
