"""Container for a job's output tables and fitted model."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabfit.models.store import Model, save_model
from tabfit.tables.versions import VersionedTable


@dataclass(frozen=True)
class JobResult:
    """A job's output tables keyed by name, primary table first, and an optional fitted model."""

    tables: Mapping[str, DataFrame]
    model: Model | None = None

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of this result with the given tables added."""
        return replace(self, tables={**self.tables, **tables})

    def publish(self, spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
        """Store each table under its name and the model as ``model``; return the stored tables."""
        if self.model:
            save_model(spark, self.model, f"{output_dir}/model")
        return {
            name: VersionedTable(spark, f"{output_dir}/{name}").publish(table)
            for name, table in self.tables.items()
        }
