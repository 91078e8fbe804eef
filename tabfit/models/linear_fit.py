"""Linear regression with optional regularization, solved from the moments of the training data.

A model minimizes the same objective as Spark's ``LinearRegression``::

    MSE / 2 + reg_param * (elastic_net * sum|v| + (1 - elastic_net) * sum(v^2) / (2 t))

``v`` is each coefficient times its feature's standard deviation, and ``t`` is the label's standard
deviation. The intercept is not penalized, and constant features get a coefficient of 0.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.vectors import sparse_dot
from tabfit.operators.moments import Moments

# Computing moments costs O(n_features^2) per row; above this limit, sparse passes are cheaper.
MAX_ONE_PASS_FEATURES = 512

_MAX_SWEEPS = 1000
# Directions with a relative variance below this threshold are treated as collinear.
_RANK_TOLERANCE = 1e-13
# An update this small relative to the terms in its sum is floating-point noise.
_ROUNDING_TOLERANCE = 1e-14


class Setting(NamedTuple):
    """Regularization parameters for a linear model. Defaults to ordinary least squares."""

    reg_param: float = 0.0
    fit_intercept: bool = True
    elastic_net: float = 0.0

    def columns(self) -> list[Column]:
        """Return the parameters as literal columns."""
        return [F.lit(value).alias(name) for name, value in self._asdict().items()]


@dataclass(frozen=True)
class LinearFit:
    """Coefficients by feature index on the original scale, with intercept and objective value."""

    coefficients: np.ndarray
    intercept: float
    objective: float

    def prediction(self) -> Column:
        """Return a column expression for the model's prediction."""
        indices = F.col("feature_indices")
        values = F.col("feature_values")
        return sparse_dot(indices, values, self.coefficients) + self.intercept


def fit_moments(moments: Moments, params: Setting = Setting()) -> LinearFit:
    """Fit a linear model from precomputed ``moments`` without scanning the data."""
    if not moments.n:
        raise ValueError("Cannot fit a regression: there are no complete training rows")
    *feature_stds, label_std = np.sqrt(np.diag(moments.covariance))
    l1 = params.reg_param * params.elastic_net
    l2 = params.reg_param * (1 - params.elastic_net)
    # A constant label makes the L2 penalty infinite, so all coefficients are zero.
    free_indices = np.flatnonzero(feature_stds if label_std or not l2 else [])
    l2 /= label_std or 1.0

    second_moments = moments.covariance
    if not params.fit_intercept:
        second_moments = second_moments + np.outer(moments.mean, moments.mean)
    scale = np.array(feature_stds)[free_indices]
    gram = second_moments[np.ix_(free_indices, free_indices)] / np.outer(
        scale, scale
    ) + l2 * np.eye(len(free_indices))
    v = _minimize(gram, second_moments[free_indices, -1] / scale, l1)

    coefficients = np.zeros(len(feature_stds))
    coefficients[free_indices] = v / scale
    intercept = (
        moments.mean[-1] - moments.mean[:-1] @ coefficients
        if params.fit_intercept
        else 0
    )
    penalty = l1 * np.abs(v).sum() + l2 * (v @ v) / 2
    objective = moments.mean_squared_error(coefficients, intercept) / 2 + penalty
    return LinearFit(coefficients, float(intercept), float(objective))


def _minimize(gram: np.ndarray, target: np.ndarray, l1: float) -> np.ndarray:
    """Minimize ``v'Gv / 2 - target'v + l1 * sum|v|``.

    If ``l1`` is zero, this is a linear system. Otherwise, coordinate descent finds the active set
    of non-zero entries (Friedman, Hastie and Tibshirani, 2010). It converges slowly on correlated
    features, so the active set is solved exactly between sweeps.
    """
    if not l1 or not len(target):
        return np.linalg.lstsq(gram, target, rcond=_RANK_TOLERANCE)[0]
    v = np.zeros(len(target))
    for _ in range(_MAX_SWEEPS):
        v_prev = v.copy()
        for j, row in enumerate(gram):
            rho = target[j] - row @ v + row[j] * v[j]
            v[j] = (rho - min(max(rho, -l1), l1)) / row[j]
        tolerance = (
            _ROUNDING_TOLERANCE
            * (np.abs(target) + np.abs(gram) @ np.abs(v))
            / np.diag(gram)
        )
        if np.all(np.abs(v - v_prev) <= tolerance):
            return v
        _solve_active_set(v, gram, target, l1)
    raise ArithmeticError(f"The elastic net did not converge in {_MAX_SWEEPS} sweeps")


def _solve_active_set(
    v: np.ndarray, gram: np.ndarray, target: np.ndarray, l1: float
) -> None:
    """Optimize the non-zero entries of ``v`` in place. Any that reach zero leave the active set."""
    while len(active := np.flatnonzero(v)):
        hessian = gram[np.ix_(active, active)] * (
            1 + _RANK_TOLERANCE * np.eye(len(active))
        )
        step = np.linalg.solve(hessian, (target - gram @ v - l1 * np.sign(v))[active])
        overshoot = -step / v[active]
        if overshoot.max() < 1:
            v[active] += step
            return
        v[active] += step / overshoot.max()
        v[active[overshoot.argmax()]] = 0.0
