"""Index, one-hot encode and assemble DataFrame columns into a feature vector."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabfit.functions.values import column, join_matching_names
from tabfit.functions.vectors import array_literal, weighted_sum
from tabfit.operators.categories import learn_categories
from tabfit.operators.frames import require_columns
from tabfit.tables.bounded import create_local_df

# Names of the columns added by splitting, encoding and scoring.
RESERVED_NAMES = ("label", "bucket", "split", "features", "status", "prediction")


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input columns. Categorical features come first in the feature vector."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"A model needs one or more features, each named once: {self.names}"
            )
        if reserved := [name for name in self.names if name.lower() in RESERVED_NAMES]:
            raise ValueError(
                f"Rename the features with reserved names: {', '.join(reserved)}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def check(self, df: DataFrame) -> None:
        """Raise if a feature column is missing from ``df`` or has an unsupported data type."""
        require_columns(df.columns, self.names)
        for names, allowed_types, message in (
            (self.categorical, StringType | NumericType, "Cannot use as categories"),
            (
                self.numeric,
                NumericType | BooleanType,
                "Cannot assemble without encoding",
            ),
        ):
            fields = [df.schema[name] for name in names]
            invalid = [
                f.simpleString()
                for f in fields
                if not isinstance(f.dataType, allowed_types)
            ]
            if invalid:
                raise TypeError(f"{message}: {', '.join(invalid)}")


class FeatureSlot(NamedTuple):
    """One position in the feature vector: a numeric feature or one category of a feature."""

    feature: str
    category: str | None = None

    @property
    def term(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


@dataclass(frozen=True)
class Encoder:
    """Defines the feature vector layout and encodes batch or streaming DataFrames.

    ``categories`` lists each categorical feature's values, most frequent first. Each value gets one
    slot, except the last if ``drop_rarest`` is set. Encoding never fails on a row: null or unseen
    categories are encoded as the rarest and reported by ``unseen``, and numeric nulls become NaN.
    """

    categories: Mapping[str, Sequence[str]]
    numeric: Sequence[str]
    drop_rarest: bool = True

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureColumns) -> Self:
        """Learn the categories of all features in one pass over ``train_df``."""
        features.check(train_df)
        counts = learn_categories(train_df, features.categorical)
        return cls(
            {name: list(values) for name, values in counts.items()},
            list(features.numeric),
        )

    @property
    def features(self) -> FeatureColumns:
        return FeatureColumns(tuple(self.categories), tuple(self.numeric))

    @property
    def rarest(self) -> list[FeatureSlot]:
        """Each feature's least frequent category, encoded as all zeros with ``drop_rarest``."""
        return [
            FeatureSlot(name, categories[-1])
            for name, categories in self.categories.items()
        ]

    @property
    def slots(self) -> list[FeatureSlot]:
        """The feature slots in vector order."""
        one_hot_slots = [
            FeatureSlot(name, category)
            for name, categories in self.categories.items()
            for category in (categories[:-1] if self.drop_rarest else categories)
        ]
        return one_hot_slots + [FeatureSlot(name) for name in self.numeric]

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return the slots and their 0-based indices as a DataFrame."""
        rows = ((index, *slot) for index, slot in enumerate(self.slots))
        return create_local_df(spark, rows, "slot int, feature string, category string")

    def transform(self, df: DataFrame) -> DataFrame:
        """Index the categories and add the ``features`` vector column."""
        return self.with_vector(self.with_indices(df))

    def with_indices(self, df: DataFrame) -> DataFrame:
        """Add the category index columns required by ``index``, ``unseen`` and ``dot``."""
        self.features.check(df)
        if not self.categories:
            return df
        input_cols = self._plainly_named(self.categories)
        indexer = StringIndexerModel.from_arrays_of_labels(
            list(self.categories.values()),
            inputCols=list(input_cols),
            outputCols=[self._helper("index", name) for name in self.categories],
            handleInvalid="keep",
        )
        return indexer.transform(df.withColumns(input_cols))

    def with_vector(self, indexed_df: DataFrame) -> DataFrame:
        """Add ``features`` and the columns required by ``one_hot`` to an indexed DataFrame."""
        numeric_cols = self._plainly_named(self.numeric)
        level_cols = {
            self._helper("level", name): self._level(name) for name in self.categories
        }
        one_hot_cols = [self._helper("one_hot", name) for name in self.categories]
        df = indexed_df.withColumns(numeric_cols | level_cols)
        if level_cols:
            # Passing cardinalities as metadata lets OneHotEncoder fit without scanning the data.
            # Set dropLast after fitting, or it would reject a feature with a single category.
            metadata_cols = map(
                _nominal_column, level_cols, map(self._n_levels, self.categories)
            )
            encoder = OneHotEncoder(
                inputCols=list(level_cols), outputCols=one_hot_cols, dropLast=False
            )
            df = (
                encoder.fit(df.select(*metadata_cols))
                .setDropLast(self.drop_rarest)
                .transform(df)
            )
        input_cols = [*one_hot_cols, *numeric_cols]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(df)

    def index(self, feature: str) -> Column:
        """Return the category index, which is past the known range for null or unseen values."""
        return F.expr(f"int({self._helper('index', feature)})")

    def one_hot(self, feature: str) -> Column:
        """Return the one-hot vector column for a categorical feature."""
        return F.col(self._helper("one_hot", feature))

    def unseen(self) -> Column:
        """Return the comma-separated names of a row's features with a null or unseen category."""
        return join_matching_names(
            {
                name: F.expr(f"{self._helper('index', name)} >= {len(categories)}")
                for name, categories in self.categories.items()
            }
        )

    def dot(self, weights: Sequence[float]) -> Column:
        """Compute the dot product with ``weights`` in SQL, without assembling the vector."""
        slot_weights = dict(zip(self.slots, weights, strict=True))
        total = weighted_sum(
            {name: slot_weights[FeatureSlot(name)] for name in self.numeric}
        )
        for name, categories in self.categories.items():
            lookup = array_literal(
                slot_weights.get(FeatureSlot(name, value), 0.0) for value in categories
            )
            total += F.get(lookup, self._level(name))
        return total

    def _level(self, feature: str) -> Column:
        return F.least(self.index(feature), F.lit(self._n_levels(feature) - 1))

    def _n_levels(self, feature: str) -> int:
        """Count the levels, reserving one for unseen values if the training data was empty."""
        return max(len(self.categories[feature]), 1)

    def _plainly_named(self, names: Iterable[str]) -> dict[str, Column]:
        """Alias the columns, since Spark ML parses a dot in a name as struct field access."""
        return {self._helper("input", name): column(name) for name in names}

    def _helper(self, prefix: str, feature: str) -> str:
        return f"_{prefix}_{self.features.names.index(feature)}"


def _nominal_column(name: str, size: int) -> Column:
    return F.lit(0.0).alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
    )
