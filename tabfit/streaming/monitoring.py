"""Update profiles, models and metrics from running aggregates, without rereading earlier rows."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabfit.functions.values import column
from tabfit.models.linear_fit import fit_moments
from tabfit.operators.evaluation import complete_confusion, count_confusion_cells
from tabfit.operators.moments import Moments
from tabfit.operators.profiling import complete_profile, aggregate_numeric_stats
from tabfit.streaming.runs import StreamRun
from tabfit.tables.bounded import create_local_df

# A standard deviation this small relative to the mean is floating-point error from merging running
# means, so the column is treated as constant.
_VARIANCE_TOLERANCE = 1e-12


def track_profile(df: DataFrame, names: Sequence[str], run: StreamRun) -> DataFrame:
    """Maintain the ``profile`` table with the ``numeric_profile`` of all rows seen so far."""
    finalize = partial(complete_profile, names=names)
    return run.publish(aggregate_numeric_stats(df, names), "profile", finalize)


def track_confusion(
    predictions: DataFrame, classes: Sequence[int], run: StreamRun
) -> DataFrame:
    """Maintain the ``confusion`` matrix table for a stream of labelled predictions."""
    finalize = partial(complete_confusion, classes=classes)
    return run.publish(count_confusion_cells(predictions), "confusion", finalize)


def track_linear_fit(
    df: DataFrame, features: Sequence[str], run: StreamRun
) -> DataFrame:
    """Maintain the ``coefficients`` table with the least-squares fit of ``label`` on all rows seen.

    The streaming state is a single row of moments. Fitting from it after each batch is equivalent
    to refitting on all data received. The table is empty until the first row arrives.
    """

    def fit_coefficients(aggregates: DataFrame) -> DataFrame:
        (row,) = aggregates.collect()
        terms = []
        if row.n:
            moments = _to_moments(row)
            fit = fit_moments(moments)
            rmse = math.sqrt(
                moments.mean_squared_error(fit.coefficients, fit.intercept)
            )
            values = zip(
                [*features, "intercept"],
                [*fit.coefficients, fit.intercept],
                strict=True,
            )
            terms = [(term, value, row.n, rmse) for term, value in values]
        schema = "term string, coefficient double, n bigint, rmse double"
        return create_local_df(aggregates.sparkSession, terms, schema)

    return run.publish(
        _aggregate_moments(df, [*features, "label"]), "coefficients", fit_coefficients
    )


def _aggregate_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute moments of a few columns as SQL aggregates that Spark can keep as streaming state."""
    values = [column(name) for name in names]
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)
    ]
    return df.agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(value) for value in values]).alias("mean"),
        F.array(*covariances).alias("upper_triangle"),
    )


def _to_moments(aggregates: Row) -> Moments:
    mean = np.array(aggregates.mean)
    covariance = np.zeros((len(mean), len(mean)))
    rows, columns = np.triu_indices(len(mean))
    covariance[rows, columns] = covariance[columns, rows] = aggregates.upper_triangle
    has_variance = np.diag(covariance) > (_VARIANCE_TOLERANCE * mean) ** 2
    return Moments(
        aggregates.n, mean, covariance * np.outer(has_variance, has_variance)
    )
