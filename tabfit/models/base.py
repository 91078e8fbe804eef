"""Base class for supervised models, with DataFrame scoring that tolerates invalid rows."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.operators.encoding import Encoder
from tabfit.operators.frames import is_usable

SCORED = "scored"
INCOMPLETE = "incomplete"
UNSEEN_CATEGORY = "unseen_category"


@dataclass(frozen=True)
class TabularModel(ABC):
    """A fitted model and its feature encoder. Scoring adds the columns listed in ``outputs``."""

    outputs: ClassVar[tuple[str, ...]]

    encoder: Encoder

    def score(self, df: DataFrame, unseen_as_rarest: bool = False) -> DataFrame:
        """Score a batch or streaming DataFrame. Needs no label, and bad rows do not fail the job.

        ``status`` is ``incomplete`` if a feature is null or not finite, ``unseen_category`` if a
        category was not seen in training, and ``scored`` otherwise. Model outputs are null for
        unscored rows. ``unseen_features`` lists the features with unseen categories. With
        ``unseen_as_rarest``, those rows are scored using the feature's rarest category instead.
        """
        indexed = self.encoder.with_indices(df).withColumn(
            "unseen_features", self.encoder.unseen()
        )
        status = F.when(~is_usable(df, self.encoder.features.names), INCOMPLETE)
        if not unseen_as_rarest:
            status = status.when(F.col("unseen_features") != "", UNSEEN_CATEGORY)
        scored = self._apply(indexed.withColumn("status", status.otherwise(SCORED)))
        outputs = {
            name: F.when(F.col("status") == SCORED, F.col(name))
            for name in self.outputs
        }
        temp_columns = set(scored.columns) - {
            *df.columns,
            "status",
            "unseen_features",
            *outputs,
        }
        return scored.withColumns(outputs).drop(*temp_columns)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the model outputs, dropping rows that cannot be scored."""
        return (
            self.score(df)
            .filter(F.col("status") == SCORED)
            .drop("status", "unseen_features")
        )

    @abstractmethod
    def _apply(self, indexed: DataFrame) -> DataFrame:
        """Add output columns to rows with category indices. Must not fail on incomplete rows."""
