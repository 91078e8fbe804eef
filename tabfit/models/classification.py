"""Tabular classifiers and their encoded training data."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import quoted
from tabfit.models.base import TabularModel
from tabfit.operators.categories import learn_categories
from tabfit.operators.encoding import Encoder, FeatureColumns
from tabfit.operators.frames import is_usable
from tabfit.operators.scaling import compute_scale_factors, build_standard_scaler
from tabfit.tables.columns import unique_column_name
from tabfit.tables.numbering import with_duplicate_index

# Above this row count, both the number and the size of tasks grow: 8 tasks handle 113,000 rows,
# and 10,000 tasks handle five billion.
_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class Classifier(TabularModel):
    """A classifier for integer labels. ``classes`` holds the training labels in ascending order.

    Scoring adds ``prediction``, the most probable class (the lowest on ties), and
    ``probabilities``, a map from class to probability.
    """

    outputs = ("prediction", "probabilities")

    classes: Sequence[int]


@dataclass(frozen=True)
class PipelineClassifier(Classifier):
    """A Spark ML pipeline over the feature vector that ends in a probabilistic classifier."""

    pipeline: PipelineModel

    @property
    def predictor(self) -> ProbabilisticClassificationModel:
        return self.pipeline.stages[-1]

    def _apply(self, indexed: DataFrame) -> DataFrame:
        classes = F.lit(list(self.classes))
        # Logistic regression returns two probabilities even when trained on a single class.
        probabilities = F.slice(vector_to_array("probability"), 1, len(self.classes))
        return self.pipeline.transform(self.encoder.with_vector(indexed)).withColumns(
            {
                "prediction": F.get(classes, F.col("prediction").cast("int")),
                "probabilities": F.map_from_arrays(classes, probabilities),
            }
        )


def probability_of(label: Column | int) -> Column:
    """Return the predicted probability of a class: 0 if unseen in training, null if not scored."""
    probability = F.coalesce(
        F.try_element_at("probabilities", F.lit(label)), F.lit(0.0)
    )
    return F.when(F.col("probabilities").isNotNull(), probability)


class TrainingSet(AbstractContextManager):
    """The valid rows of ``train``, encoded once for reuse across classifiers.

    Categories and the classes of the integer ``label`` are learned in one pass. ``standardize``
    scales every vector slot to zero mean and unit variance. ``redeal`` repartitions and orders the
    rows deterministically by content, regardless of file layout or core count. A perceptron's
    weights depend on partitioning and order, whereas a convex model's optimum does not.

    In ``rows``, ``label`` is an index into the sorted classes. Spark ML keeps its own copy of the
    data during a fit, so the rows are cached only if ``shared`` by several fits, and are
    unpersisted when the ``with`` block exits. Lost partitions are recomputed.
    """

    def __init__(
        self,
        train: DataFrame,
        features: FeatureColumns,
        standardize: bool = False,
        drop_rarest: bool = True,
        redeal: bool = True,
        shared: bool = False,
    ):
        features.check(train)
        columns = [*features.names, "label"]
        train = train.filter(is_usable(train, columns)).select(*map(quoted, columns))
        counts = learn_categories(train, [*features.categorical, "label"])
        self.class_counts = dict(
            sorted((int(label), n) for label, n in counts.pop("label").items())
        )
        if not self.class_counts:
            raise ValueError(
                "Cannot fit a classifier: there are no complete training rows"
            )
        categories = {name: list(values) for name, values in counts.items()}
        self.encoder = Encoder(categories, list(features.numeric), drop_rarest)

        self._shared, self._cached = shared, []
        if redeal:
            train = _distribute_rows(train, sum(self.class_counts.values()))
        vectors = self._labelled(self.encoder.transform(train))
        self._scaling = (
            [build_standard_scaler(center=True).fit(vectors)] if standardize else []
        )
        self.rows = PipelineModel(self._scaling).transform(vectors)
        self.vector_column = "scaled" if standardize else "features"

    def __exit__(self, *_) -> None:
        for df in self._cached:
            df.unpersist()

    def fit(self, estimator: Estimator) -> PipelineClassifier:
        """Fit a probabilistic Spark ML classifier and wrap it with the preprocessing steps."""
        params = {estimator.featuresCol: self.vector_column}
        return self.classifier(estimator.fit(self.rows, params))

    def classifier(
        self, predictor: ProbabilisticClassificationModel
    ) -> PipelineClassifier:
        """Prepend the preprocessing steps to a fitted model that reads ``vector_column``."""
        pipeline = PipelineModel([*self._scaling, predictor])
        return PipelineClassifier(self.encoder, list(self.class_counts), pipeline)

    def standardization(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(mean, scale)`` such that ``vector_column`` is ``(features - mean) * scale``."""
        if not self._scaling:
            return np.zeros(len(self.encoder.slots)), np.ones(len(self.encoder.slots))
        (scaler,) = self._scaling
        return scaler.mean.toArray(), compute_scale_factors(scaler.std.toArray())

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode other labelled data to match ``rows``, dropping rows that cannot be scored."""
        valid_df = df.filter(is_usable(df, [*self.encoder.features.names, "label"]))
        encoded = self.encoder.transform(valid_df).filter(self.encoder.unseen() == "")
        return PipelineModel(self._scaling).transform(self._labelled(encoded))

    def _labelled(self, encoded: DataFrame) -> DataFrame:
        labelled = encoded.select("features", _class_index(self.class_counts))
        if self._shared:
            self._cached.append(labelled.persist())
        return labelled


def _class_index(classes: Iterable[int]) -> Column:
    """Map labels to the zero-based indices that Spark ML requires. Unknown labels map to -1."""
    index = F.array_position(F.lit(list(classes)), F.col("label")) - 1
    return index.cast("double").alias("label")


def _distribute_rows(train: DataFrame, n_rows: int) -> DataFrame:
    duplicate_index_col = unique_column_name(train, "copy")
    n_partitions = max(1, int((n_rows / _ROWS_PER_TASK) ** (2 / 3)))
    return with_duplicate_index(train, duplicate_index_col, n_partitions).drop(
        duplicate_index_col
    )
