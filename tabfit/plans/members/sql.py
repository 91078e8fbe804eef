"""DuckDB reference SQL for the member queries that have a SQL equivalent."""

from tabfit.plans.members.jobs import FEATURE_HEADERS, LABEL_HEADER
from tabfit.plans.sql import format_each, parsed, split_files_ctes

_HEADERS = (*FEATURE_HEADERS, LABEL_HEADER)
_VALUE = parsed("fields[list_position(names, '{0}')]", "double")

FEATURE_ROWS = f"""
WITH {split_files_ctes("FROM export_lines WHERE dataset = 'shop_members'", "file_id")}
SELECT line_id, {_VALUE.format(LABEL_HEADER)} AS label, [{format_each(_VALUE, FEATURE_HEADERS)}] AS features
FROM data
WHERE len(fields) = len(names)
  AND {format_each("len(list_filter(names, lambda name: name = '{0}')) = 1", _HEADERS, " AND ")}
  AND {format_each(f"{_VALUE} IS NOT NULL", _HEADERS, " AND ")}
"""
