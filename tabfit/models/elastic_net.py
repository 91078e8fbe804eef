"""Elastic-net regression on sparse examples, sharing one scan across hyperparameter settings.

Spark's ``LinearRegression`` rescans the data for every setting. With up to a few hundred features,
moments computed in one pass are enough to fit and evaluate all settings and refit the final model.
Wider data falls back to ``LinearRegression``.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.models.linear_fit import (
    MAX_ONE_PASS_FEATURES,
    LinearFit,
    Setting,
    fit_moments,
)
from tabfit.operators.moments import Moments, compute_sparse_moments
from tabfit.operators.sparse import with_vectors
from tabfit.operators.splits import part
from tabfit.tables.workspace import materialize

# Every task gets a copy of the coefficients, which take 32 MB at this feature count.
MAX_FEATURES = 2**22
_MAX_ITERATIONS = 5000


class RmseMetrics(NamedTuple):
    """The root mean squared error per model over ``n`` rows. Entries are None if ``n`` is 0."""

    n: int
    rmse: list[float | None]


class LinearFitter(Protocol):
    """Fits and evaluates linear models on named dataset splits."""

    def fit(self, params: Setting, *splits: str) -> LinearFit: ...

    def errors(self, models: Sequence[LinearFit], split: str) -> RmseMetrics: ...


class MomentFitter:
    """Fits and evaluates models from per-split moments computed in one pass."""

    def __init__(self, examples: DataFrame, n_features: int):
        self._moments = compute_sparse_moments(examples, n_features, "split")

    def fit(self, params: Setting, *splits: str) -> LinearFit:
        return fit_moments(self._of(*splits), params)

    def errors(self, models: Sequence[LinearFit], split: str) -> RmseMetrics:
        if split not in self._moments:
            return RmseMetrics(0, [None] * len(models))
        moments = self._moments[split]
        mse_values = (
            moments.mean_squared_error(model.coefficients, model.intercept)
            for model in models
        )
        return RmseMetrics(moments.n, list(map(math.sqrt, mse_values)))

    def _of(self, *splits: str) -> Moments:
        split_moments = [
            self._moments[split] for split in splits if split in self._moments
        ]
        if not split_moments:
            raise ValueError(f"There are no {' or '.join(splits)} rows")
        return reduce(operator.add, split_moments)


class IterativeFitter:
    """Fits each model with Spark ML, whose cost is linear in the number of features."""

    def __init__(self, examples: DataFrame, n_features: int):
        selected = examples.select(
            "split", "label", "feature_indices", "feature_values"
        )
        self._vectors = materialize(with_vectors(selected, n_features), "vectors")

    def fit(self, params: Setting, *splits: str) -> LinearFit:
        train = part(self._vectors, *splits)
        n, label_variance = train.agg(F.count("*"), F.var_samp("label")).first()
        if not n:
            raise ValueError(f"There are no {' or '.join(splits)} rows")
        # This solver uses sample standard deviations, which inflate both penalties by the same factor.
        model = LinearRegression(
            regParam=params.reg_param * math.sqrt((n - 1) / n),
            elasticNetParam=params.elastic_net,
            fitIntercept=params.fit_intercept,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
            tol=1e-10,
        ).fit(train)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"The fit did not converge in {_MAX_ITERATIONS} iterations"
            )
        # Spark reports the objective in units of the label's variance.
        objective = model.summary.objectiveHistory[-1] * (label_variance or 1.0)
        return LinearFit(model.coefficients.toArray(), model.intercept, objective)

    def errors(self, models: Sequence[LinearFit], split: str) -> RmseMetrics:
        rmse_exprs = [
            F.sqrt(F.avg((F.col("label") - model.prediction()) ** 2))
            for model in models
        ]
        n, *rmse = part(self._vectors, split).agg(F.count("*"), *rmse_exprs).first()
        return RmseMetrics(n, rmse)


def create_linear_fitter(examples: DataFrame, n_features: int) -> LinearFitter:
    """Create a fitter suited to the feature count. ``examples`` must have a ``split`` column."""
    if n_features > MAX_FEATURES:
        raise ValueError(
            f"A linear model has at most {MAX_FEATURES} features, not {n_features}"
        )
    fitter_cls = (
        MomentFitter if n_features <= MAX_ONE_PASS_FEATURES else IterativeFitter
    )
    return fitter_cls(examples, n_features)


def fit_elastic_net(examples: DataFrame, n_features: int, params: Setting) -> LinearFit:
    """Fit a single elastic-net model on all examples."""
    fitter = create_linear_fitter(
        examples.withColumn("split", F.lit("training")), n_features
    )
    return fitter.fit(params, "training")
