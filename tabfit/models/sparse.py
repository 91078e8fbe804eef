"""A linear model fitted on sparse examples that can be saved and used to score new data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.models.elastic_net import MAX_FEATURES
from tabfit.models.linear_fit import LinearFit, Setting
from tabfit.operators.sparse import lookup_feature_values
from tabfit.tables.bounded import collect_bounded, create_local_df


@dataclass(frozen=True)
class SparseRegressor:
    """Non-zero coefficients as (feature index, value) pairs, with the regularization used."""

    setting: Setting
    n_features: int
    coefficients: Sequence[Sequence[float]]
    intercept: float

    @classmethod
    def of_fit(
        cls,
        fit: LinearFit,
        regularization: Setting,
        n_features: int,
        slots_df: DataFrame,
    ) -> Self:
        """Build a model from a fit on compacted features, restoring their original indices."""
        slot_rows = collect_bounded(
            slots_df.select("feature_index", "slot"), MAX_FEATURES, "features"
        )
        values = fit.coefficients.tolist()
        coefficients = sorted(
            [index, values[slot]] for index, slot in slot_rows if values[slot]
        )
        return cls(regularization, n_features, coefficients, fit.intercept)

    def score(self, examples_df: DataFrame, key: str) -> DataFrame:
        """Add ``prediction``. Features unseen in training contribute 0, even if out of range."""
        schema = "feature_index int, coefficient double"
        coefficients_df = create_local_df(
            examples_df.sparkSession, self.coefficients, schema
        )
        terms = F.zip_with(
            "feature_values", "coefficient", lambda value, weight: value * weight
        )
        prediction = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        joined_df = lookup_feature_values(
            examples_df, key, coefficients_df, "coefficient"
        )
        return joined_df.withColumn("prediction", prediction).drop("coefficient")
