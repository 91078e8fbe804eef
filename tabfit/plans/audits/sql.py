"""DuckDB reference queries for schema inference and the field count audit."""

from tabfit.plans.sql import parsed, split_files_ctes, union_all

INFERRED_TYPES = f"""
WITH {split_files_ctes("FROM export_lines", "dataset, file_id")},
cells AS (
    SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
           NULL AS field
    FROM headers
    UNION ALL
    SELECT dataset, unnest(names), NULL, unnest(fields) FROM data WHERE len(fields) = len(names))
SELECT dataset, column_name, min(place)::INT AS column_no,
       count(*) FILTER (field <> '') AS n_values,
       count(*) FILTER (field = '') AS n_empty,
       CASE n_values
           WHEN 0 THEN 'string'
           WHEN count({parsed("field", "int")}) THEN 'int'
           WHEN count({parsed("field", "bigint")}) THEN 'bigint'
           WHEN count({parsed("field", "double", ["NaN", "Inf", "-Inf"])}) THEN 'double'
           WHEN count({parsed("field", "boolean")}) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type
FROM cells GROUP BY dataset, column_name
"""

_ALL_LINES = union_all(
    "SELECT '{0}' AS source, file_id, line_id, line_no, raw_line FROM {0}",
    ("cell_lines", "findoc_lines", "export_lines"),
)

FILE_WIDTHS = f"""
WITH {split_files_ctes(_ALL_LINES, "source, file_id")},
widths AS (SELECT source, file_id, len(fields) - len(names) AS surplus FROM data)
SELECT source, file_id, sep, len(names)::INT AS header_fields, count(surplus) AS n_lines,
       count(*) FILTER (surplus < 0) AS n_narrower, count(*) FILTER (surplus > 0) AS n_wider,
       count(*) FILTER (surplus = 1) > count(surplus) / 2 AS shifted
FROM headers LEFT JOIN widths USING (source, file_id)
GROUP BY source, file_id, sep, names
"""
