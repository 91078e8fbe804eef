"""Scale features to unit sample standard deviation. Constant features are scaled to 0."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.vectors import numeric_array, weighted_array


@dataclass(frozen=True)
class ColumnScaler:
    """Scales numeric columns by the standard deviations learned from training data."""

    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, names: Sequence[str]) -> Self:
        """Fit the scaler on any number of columns. All their values must be finite."""
        values_df = train_df.select(
            F.posexplode(numeric_array(names)).alias("position", "value")
        )
        stddev = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
        stddevs = dict(values_df.groupBy("position").agg(stddev).collect())
        return cls(
            {name: stddevs.get(position) or 0.0 for position, name in enumerate(names)}
        )

    def scaled(self) -> Column:
        """Return the scaled values as an array column. They are not centered, so zeros stay zero."""
        return weighted_array(
            dict(zip(self.deviations, compute_scale_factors(self.deviations.values())))
        )


def build_standard_scaler(center: bool = False) -> StandardScaler:
    """Build a Spark ML ``StandardScaler`` that reads ``features`` and outputs ``scaled``."""
    return StandardScaler(
        inputCol="features", outputCol="scaled", withStd=True, withMean=center
    )


def compute_scale_factors(stddevs: Iterable[float]) -> np.ndarray:
    """Return the reciprocal of each standard deviation, or 0 for a constant feature."""
    return np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])
