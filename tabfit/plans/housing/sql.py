"""DuckDB reference SQL for the census tract queries that do not fit a model."""

from tabfit.plans.catalog import HOUSING_TRACTS
from tabfit.plans.housing.problem import FEATURES
from tabfit.plans.sql import format_each, train_or_test, union_all

PROFILE = union_all(
    """SELECT '{0}' AS column_name, count({0}) AS n, count(finite) AS n_finite,
              avg(finite) AS mean, stddev_samp(finite) AS stddev,
              min(finite) AS min_value, max(finite) AS max_value
       FROM (SELECT {0}, if(isfinite({0}), {0}::DOUBLE, NULL) AS finite FROM housing_tracts)""",
    HOUSING_TRACTS.value_columns,
)

_SCALED = "coalesce({0} / (SELECT nullif(stddev_samp({0}), 0) FROM tracts WHERE split = 'train'), 0)"

HOLDOUT_SCALING = f"""
WITH tracts AS (
    SELECT *, {train_or_test("tract_id")} AS split
    FROM housing_tracts WHERE {format_each("isfinite({0})", HOUSING_TRACTS.value_columns, " AND ")})
SELECT tract_id, medv AS label, [{format_each(_SCALED, FEATURES.numeric)}] AS features
FROM tracts WHERE split = 'test'
"""
