"""DuckDB reference queries for parsing and scaling tissue samples."""

from tabfit.plans.catalog import CELL_MEASUREMENTS
from tabfit.plans.sql import IS_DATA_LINE, format_each, parsed

PARSED_LINES = f"""
WITH lines AS (
    SELECT line_id, string_split(raw_line, ',') AS fields FROM cell_lines WHERE {IS_DATA_LINE}),
typed AS (
    SELECT line_id,
           {parsed("fields[1]", "int")} AS number,
           [{parsed("field", "double")} FOR field IN fields[2:]] AS decimals,
           CASE WHEN len(fields) <> 31 THEN 'wrong_width'
                WHEN number IS NULL OR list_count(decimals) < 30 THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM lines)
SELECT line_id, status,
       if(status = 'ok', number, NULL) AS row_no,
       if(status = 'ok', decimals, NULL) AS measurements
FROM typed
"""

SCALED_VECTORS = f"""
SELECT sample_id,
       [{format_each("coalesce({0} / nullif(stddev_samp({0}) OVER (), 0), 0)", CELL_MEASUREMENTS)}]
       AS scaled
FROM cell_samples WHERE {format_each("isfinite({0})", CELL_MEASUREMENTS, " AND ")}
"""
