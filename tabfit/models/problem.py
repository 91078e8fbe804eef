"""Definition of a supervised learning problem: label, features, row filter and split."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType, NumericType

from tabfit.functions.values import column
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.frames import is_usable, require_columns
from tabfit.operators.splits import (
    SEED,
    TRAIN_TEST,
    part,
    with_hash_split,
    with_random_split,
)


@dataclass(frozen=True)
class Problem:
    """The label, features and train/test split configuration of a supervised task.

    Rows are split by a hash of ``key`` using ``weights`` and ``seed``, or randomly per row if there
    is no key. ``classes`` lists the valid labels for classification and is empty for regression.
    ``also_required`` lists additional columns that must have valid values. Using the label as a
    feature gives a perfect but useless fit (target leakage), so it is rejected unless
    ``allow_leakage`` is set.
    """

    key: str | None
    label: str
    features: FeatureColumns
    classes: tuple[int, ...] = ()
    also_required: tuple[str, ...] = ()
    allow_leakage: bool = False
    weights: tuple[float, float] = tuple(TRAIN_TEST.values())
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.label in self.features.names and not self.allow_leakage:
            raise ValueError(
                f"The label {self.label} is also a feature; set allow_leakage to fit it anyway"
            )

    def qualifies(self, df: DataFrame) -> Column:
        """Return a predicate for valid train/test rows. Raises on missing or mistyped columns."""
        required = [self.label, *self.features.names, *self.also_required]
        require_columns(df.columns, [self.key, *required] if self.key else required)
        self.features.check(df)
        if not isinstance(df.schema[self.label].dataType, NumericType | BooleanType):
            raise TypeError(
                f"Cannot use as a label: {df.schema[self.label].simpleString()}"
            )
        is_valid = is_usable(df, required)
        if self.classes:
            is_valid &= column(self.label).cast("double").isin(*self.classes)
        return is_valid

    def rows(self, df: DataFrame) -> DataFrame:
        """Return valid rows with ``label`` cast to int (classification) or double (regression)."""
        label = column(self.label).cast("int" if self.classes else "double")
        return df.filter(self.qualifies(df)).withColumn("label", label)

    def split(
        self, df: DataFrame, weights: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Return valid rows with ``label`` and ``split`` columns (train/test by default)."""
        weights = weights or dict(zip(TRAIN_TEST, self.weights, strict=True))
        if self.key is None:
            return with_random_split(self.rows(df), weights, self.seed)
        return with_hash_split(self.rows(df), [self.key], weights, self.seed)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the valid rows in the training split."""
        return part(self.split(df), "train")

    def train_test(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the valid rows into train and test DataFrames."""
        split_df = self.split(df)
        return part(split_df, "train"), part(split_df, "test")
