"""Least-squares regression on DataFrame columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.vectors import numeric_array
from tabfit.models.base import TabularModel
from tabfit.models.components import PrincipalComponents
from tabfit.models.linear_fit import MAX_ONE_PASS_FEATURES, fit_moments
from tabfit.operators.encoding import Encoder, FeatureColumns
from tabfit.operators.frames import is_usable
from tabfit.operators.moments import Moments, compute_dense_moments
from tabfit.operators.scaling import compute_scale_factors, build_standard_scaler


@dataclass(frozen=True)
class Regressor(TabularModel):
    """A linear model with an intercept and one weight per slot, in original feature units.

    The remaining fields are statistics of the ``n_train`` training rows: the sample standard
    deviation of each slot and the training metrics. ``r2`` is None if the label is constant.
    """

    outputs = ("prediction",)

    weights: Sequence[float]
    intercept: float
    deviations: Sequence[float]
    n_train: int
    mse: float
    r2: float | None

    @property
    def rmse(self) -> float:
        return math.sqrt(self.mse)

    def coefficients(self, scaled: bool = False) -> dict[str, float]:
        """Return each term's coefficient, standardized if ``scaled``, and the intercept."""
        values = np.multiply(self.weights, self.deviations if scaled else 1.0).tolist()
        terms = [slot.term for slot in self.encoder.slots]
        return {**dict(zip(terms, values, strict=True)), "intercept": self.intercept}

    def prediction(self) -> Column:
        """Return the prediction expression for complete rows with any categories indexed."""
        return self.encoder.dot(self.weights) + self.intercept

    def _apply(self, indexed_df: DataFrame) -> DataFrame:
        return indexed_df.withColumn("prediction", self.prediction())


class LeastSquares:
    """Fits ``label``, with an intercept, on ``train`` rows without null, NaN or infinite values.

    For up to a few hundred slots, moments are computed in a single pass and reused across fits to
    derive the scaling, principal components, weights and training metrics. Wider vectors stay
    sparse and are fitted with a Spark ML pipeline.
    """

    def __init__(self, train: DataFrame, features: FeatureColumns):
        features.check(train)
        self._train = train.filter(is_usable(train, [*features.names, "label"]))
        self._encoder = Encoder.fit(self._train, features)
        self._width = len(self._encoder.slots)

    def on_standardized_features(self) -> Regressor:
        """Fit on features scaled to unit standard deviation. Constant features get weight 0."""
        if self._width > MAX_ONE_PASS_FEATURES:
            return self._fit_pipeline()
        return self._fit_on(
            np.diag(compute_scale_factors(self._moments.deviations[:-1]))
        )

    def on_components(self, k: int) -> Regressor:
        """Fit on the top ``k`` principal components of the standardized features."""
        feature_moments = self._moments.times(np.eye(self._width + 1, self._width))
        return self._fit_on(
            PrincipalComponents.of_moments(feature_moments, k).projection
        )

    @cached_property
    def _moments(self) -> Moments:
        """The moments of the feature slots and the label, with the label last."""
        df = self._train
        values = numeric_array([*self._encoder.numeric, "label"])
        if self._encoder.categories:
            df = self._encoder.transform(df)
            values = F.concat(vector_to_array("features"), numeric_array(["label"]))
        return compute_dense_moments(df, values, self._width + 1)

    def _fit_on(self, basis: np.ndarray) -> Regressor:
        """Fit on features projected onto ``basis`` and map the weights back to feature space."""
        augmented_basis = np.pad(basis, (0, 1))
        augmented_basis[-1, -1] = 1.0
        fit = fit_moments(self._moments.times(augmented_basis))
        weights = basis @ fit.coefficients
        mse = self._moments.mean_squared_error(weights, fit.intercept)
        label_variance = float(self._moments.covariance[-1, -1])
        return Regressor(
            self._encoder,
            weights=weights.tolist(),
            intercept=fit.intercept,
            deviations=self._moments.deviations[:-1].tolist(),
            n_train=self._moments.n,
            mse=mse,
            r2=1 - mse / label_variance if label_variance else None,
        )

    def _fit_pipeline(self) -> Regressor:
        stages = [
            build_standard_scaler(),
            LinearRegression(featuresCol="scaled", maxIter=1000, tol=1e-14),
        ]
        scaler, lr_model = (
            Pipeline(stages=stages).fit(self._encoder.transform(self._train)).stages
        )
        stddevs = scaler.std.toArray().tolist()
        summary = lr_model.summary
        return Regressor(
            self._encoder,
            weights=(
                lr_model.coefficients.toArray() * compute_scale_factors(stddevs)
            ).tolist(),
            intercept=lr_model.intercept,
            deviations=stddevs,
            n_train=summary.numInstances,
            mse=summary.meanSquaredError,
            r2=summary.r2 if math.isfinite(summary.r2) else None,
        )


def fit_linear(train: DataFrame, features: FeatureColumns) -> Regressor:
    """Fit the encoding, the scaling and a least-squares model of ``label`` on ``train``."""
    return LeastSquares(train, features).on_standardized_features()
