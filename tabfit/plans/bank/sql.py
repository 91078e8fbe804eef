"""DuckDB reference queries for the bank marketing dataset."""

from tabfit.plans.bank.problem import FEATURE_COLUMNS, FEATURES
from tabfit.plans.catalog import BANK_CONTACTS
from tabfit.plans.sql import (
    hash_bucket,
    format_each,
    loaded_export_query,
    train_or_test,
    union_all,
)

_FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", FEATURE_COLUMNS, " AND ")

_CATEGORY_CTES = f"""
calls AS (
    SELECT *, {train_or_test("contact_id")} AS split
    FROM bank_contacts WHERE y IN (0, 1) AND {_FEATURES_NOT_NULL}),
long_form AS (
    {union_all(
        "SELECT split, {1} AS feature_no, '{0}' AS feature, {0} AS category FROM calls",
        FEATURES.categorical,
    )}),
categories AS (
    SELECT feature_no, feature, category, count(*) AS n,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS place,
           count(*) OVER (PARTITION BY feature) AS n_categories
    FROM long_form WHERE split = 'train' GROUP BY feature_no, feature, category)"""

MODEL_FRAME = f"""
SELECT contact_id, y::DOUBLE AS label, {", ".join(FEATURE_COLUMNS)}
FROM bank_contacts WHERE y IS NOT NULL AND {_FEATURES_NOT_NULL}
"""

KEYED_SPLIT = f"""
SELECT contact_id, {hash_bucket("contact_id")} AS bucket, {train_or_test("contact_id")} AS split
FROM bank_contacts
"""

CATEGORY_INDEX = f"""
WITH {_CATEGORY_CTES}
SELECT feature, category, n, (place - 1)::INT AS category_index FROM categories
"""

UNSEEN_CATEGORIES = f"""
WITH {_CATEGORY_CTES},
counts AS (
    SELECT feature,
           count(*) FILTER (split = 'train') AS train,
           count(*) FILTER (split = 'test') AS test
    FROM long_form GROUP BY feature, category)
SELECT feature,
       count(*) FILTER (train > 0) AS n_train_categories,
       count(*) FILTER (train = 1) AS n_single_categories,
       count(*) FILTER (train = 0) AS n_unseen_categories,
       sum(if(train = 0, test, 0))::BIGINT AS n_unseen_rows
FROM counts GROUP BY feature
"""

FEATURE_LAYOUT = f"""
WITH {_CATEGORY_CTES},
slots AS (
    SELECT feature_no, place, feature, category FROM categories WHERE place < n_categories
    UNION ALL
    {union_all("SELECT NULL, {1}, '{0}', NULL", FEATURES.numeric)})
SELECT (row_number() OVER (ORDER BY feature_no NULLS LAST, place) - 1)::INT AS slot,
       feature, category
FROM slots
"""

FEATURE_VECTORS = f"""
WITH {_CATEGORY_CTES},
known AS (
    SELECT *, {format_each(
        "(SELECT list(category ORDER BY place) FROM categories WHERE feature = '{0}') AS all_{0}",
        FEATURES.categorical,
    )}
    FROM calls)
SELECT contact_id, split, y AS label,
       {format_each("[(c = {0})::DOUBLE FOR c IN array_pop_back(all_{0})]", FEATURES.categorical, " || ")}
       || [{format_each("{0}::DOUBLE", FEATURES.numeric)}] AS features
FROM known WHERE {format_each("list_contains(all_{0}, {0})", FEATURES.categorical, " AND ")}
"""

BASELINE_CONFUSION = """
WITH predicted AS (
    SELECT y AS label, CASE poutcome WHEN 'success' THEN 1 WHEN 'failure' THEN 0 ELSE 2 END AS guess
    FROM bank_contacts WHERE y IS NOT NULL),
classes AS (SELECT list(DISTINCT c) AS seen FROM (SELECT unnest([label, guess]) c FROM predicted)),
cells AS (
    SELECT label, unnest(seen) AS guess FROM (SELECT unnest(seen) AS label, seen FROM classes))
SELECT cells.label, cells.guess AS prediction, count(predicted.label) AS n,
       (SELECT avg((label = guess)::DOUBLE) FROM predicted) AS accuracy
FROM cells LEFT JOIN predicted ON cells.label = predicted.label AND cells.guess = predicted.guess
GROUP BY cells.label, cells.guess
"""

INTEGER_PROFILE = union_all(
    """SELECT '{0}' AS column_name, count({0}) AS n, avg({0}) AS mean, stddev_samp({0}) AS stddev,
              min({0}) AS min_value, max({0}) AS max_value
       FROM bank_contacts""",
    ("age", "balance", "contact_day", "duration", "campaign", "pdays", "previous"),
)

LOADED_EXPORT = loaded_export_query(BANK_CONTACTS.name, BANK_CONTACTS.types)
