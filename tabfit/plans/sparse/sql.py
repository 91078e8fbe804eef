"""DuckDB SQL equivalents of the sparse dataset queries that do not train a model."""

from tabfit.plans.sql import hash_bucket, parsed

_EXAMPLE_CTES = f"""
tokenized AS (
    SELECT line_id, [token FOR token IN string_split(raw_line, ' ') IF token <> ''] AS tokens
    FROM sparse_lines),
paired AS (SELECT *, [string_split(token, ':') FOR token IN tokens[2:]] AS pairs FROM tokenized),
typed AS (
    SELECT line_id,
           {parsed("tokens[1]", "double")} AS label,
           [if(len(pair) = 2, {parsed("pair[1]", "int")}, NULL) FOR pair IN pairs] AS numbers,
           [{parsed("pair[2]", "double")} FOR pair IN pairs] AS decimals
    FROM paired),
examples AS (
    SELECT * FROM typed
    WHERE label IS NOT NULL
      AND list_count(numbers) = len(numbers) AND list_count(decimals) = len(decimals)
      AND numbers = list_sort(list_distinct(numbers)) AND coalesce(numbers[1], 1) >= 1)"""

_PROFILE_CTES = f"""{_EXAMPLE_CTES},
written AS (SELECT DISTINCT unnest(numbers) AS feature_no FROM examples),
dense AS (SELECT *, unnest((SELECT list(feature_no) FROM written)) AS feature_no FROM examples),
cells AS (SELECT *, coalesce(decimals[list_position(numbers, feature_no)], 0) AS x FROM dense),
profile AS (
    SELECT feature_no, count(*) FILTER (x <> 0) AS n_nonzero, avg(x) AS mean,
           stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
    FROM cells GROUP BY feature_no)"""

PARSED_LINES = f"""
WITH {_EXAMPLE_CTES}
SELECT line_id, label, (SELECT coalesce(max(numbers[-1]), 0) FROM examples) AS n_features,
       [number - 1 FOR number IN numbers] AS feature_indices, decimals AS feature_values
FROM examples
"""

NESTED_SPLIT = f"""
WITH {_EXAMPLE_CTES},
sets (split, low, high) AS (VALUES ('fit', 0, 71), ('validation', 72, 89), ('test', 90, 99))
SELECT split, count(label) AS n, avg(label) AS label_mean, stddev_samp(label) AS label_stddev,
       min(label) AS label_min, max(label) AS label_max
FROM sets LEFT JOIN examples ON {hash_bucket("line_id")} BETWEEN low AND high
GROUP BY split
"""

FEATURE_PROFILE = f"WITH {_PROFILE_CTES} SELECT * FROM profile"

SCALED_VECTORS = f"""
WITH {_PROFILE_CTES},
scaled AS (
    SELECT line_id, list(feature_no - 1 ORDER BY feature_no) AS kept,
           list(if(stddev > 0, x / stddev, 0) ORDER BY feature_no) AS quotients
    FROM cells JOIN profile USING (feature_no) WHERE x <> 0 GROUP BY line_id)
SELECT line_id, label,
       coalesce(kept, []) AS feature_indices, coalesce(quotients, []) AS feature_values
FROM examples LEFT JOIN scaled USING (line_id)
"""
