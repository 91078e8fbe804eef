"""Principal component analysis (PCA) on standardized features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import matrix_product
from tabfit.operators.moments import Moments, compute_dense_moments
from tabfit.operators.scaling import compute_scale_factors
from tabfit.tables.bounded import create_local_df


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading covariance eigenvectors of features divided by their standard ``deviations``.

    An eigenvector's sign is arbitrary, so it is chosen to make the entry of largest magnitude
    (the first on ties) positive. This keeps results comparable across runs.
    """

    deviations: Sequence[float]
    eigenvalues: Sequence[float]
    components: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, values: Column, width: int, k: int) -> Self:
        """Fit the scaling and top ``k`` components in one pass over arrays of length ``width``."""
        return cls.of_moments(compute_dense_moments(df, values, width), k)

    @classmethod
    def of_moments(cls, moments: Moments, k: int) -> Self:
        """Compute the top ``k`` components from precomputed ``moments``."""
        if not moments.n:
            raise ValueError("Cannot learn components: there are no complete rows")
        if not 1 <= k <= len(moments.mean):
            raise ValueError(
                f"Cannot take {k} components of {len(moments.mean)} measurements"
            )
        scaled = moments.times(np.diag(compute_scale_factors(moments.deviations)))
        eigenvectors = np.linalg.eigh(scaled.covariance).eigenvectors.T
        components = np.array(
            [_normalize_sign(component) for component in eigenvectors[::-1][:k]]
        )
        eigenvalues = scaled.times(components.T).deviations ** 2
        return cls(
            moments.deviations.tolist(), eigenvalues.tolist(), components.tolist()
        )

    @property
    def projection(self) -> np.ndarray:
        """The matrix that scales a feature vector and projects it onto the components."""
        return (np.array(self.components) * compute_scale_factors(self.deviations)).T

    @property
    def columns(self) -> list[str]:
        """The names of the projected columns: ``pc1``, ``pc2`` and so on."""
        return [f"pc{index + 1}" for index in range(len(self.components))]

    def project(self, df: DataFrame, values: Column) -> DataFrame:
        """Project the scaled, uncentered ``values``, adding one score column per component."""
        projected = df.withColumn("_scores", matrix_product(values, self.projection))
        scores = {
            name: F.col("_scores")[index] for index, name in enumerate(self.columns)
        }
        return projected.withColumns(scores).drop("_scores")

    def variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's eigenvalue, explained variance ratio and cumulative ratio."""
        # Every scaled feature has unit variance unless it is constant.
        explained = np.array(self.eigenvalues) / max(
            np.count_nonzero(self.deviations), 1
        )
        return create_local_df(
            spark,
            zip(
                range(1, len(explained) + 1),
                self.eigenvalues,
                explained,
                explained.cumsum(),
            ),
            "component int, eigenvalue double, explained double, cumulative double",
        )

    def loadings(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return one loading per component and feature, given ``feature_names`` in array order."""
        return create_local_df(
            spark,
            (
                (index, feature_name, loading)
                for index, component in enumerate(self.components, start=1)
                for feature_name, loading in zip(feature_names, component, strict=True)
            ),
            "component int, measurement string, loading double",
        )


def _normalize_sign(component: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(component)
    max_index = np.argmax(np.isclose(magnitudes, magnitudes.max(), rtol=0, atol=1e-12))
    return component * np.sign(component[max_index])
