"""Upsert into a plain Parquet table that holds the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfit.streaming.runs import StreamRun
from tabfit.tables.versions import VersionedTable


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row per ``key``, as ranked by the ``order`` columns.

    To avoid a full table rewrite per batch, each batch is deduplicated and stored as a delta.
    Deltas are compacted into a new snapshot every ``merge_every`` batches. The row with the
    greatest ``order`` values is always kept, so the order of the batches does not matter.
    """

    path: str
    schema: StructType
    key: str
    order: Sequence[str]
    merge_every: int = 16

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Replaying the same batch id is a no-op."""
        snapshots, changes = self._tables(batch_df.sparkSession)
        if batch_id % self.merge_every:
            changes.publish(self._winners(batch_df), batch_id)
        else:
            existing_df = self._stored(batch_df.sparkSession)
            snapshots.publish(
                self._winners(existing_df.unionByName(batch_df)), batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current contents of the table."""
        return self._winners(self._stored(spark))

    def _tables(self, spark: SparkSession) -> tuple[VersionedTable, VersionedTable]:
        snapshots = VersionedTable(spark, f"{self.path}/snapshots")
        return snapshots, VersionedTable(spark, f"{self.path}/changes")

    def _stored(self, spark: SparkSession) -> DataFrame:
        """Return the union of the latest snapshot and all subsequent changes."""
        snapshots, changes = self._tables(spark)
        latest_version = snapshots.latest_version()
        snapshot_df = snapshots.read(self.schema, since=latest_version)
        return snapshot_df.union(changes.read(self.schema, since=latest_version + 1))

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key.

        Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
        """
        latest_row = F.max_by(F.struct(*self.schema.names), F.struct(*self.order))
        return df.groupBy(self.key).agg(latest_row.alias("winner")).select("winner.*")


def upsert_stream(
    stream: DataFrame, key: str, order_by: Sequence[str], run: StreamRun, name: str
) -> DataFrame:
    """Upsert each batch of the stream into the table ``name``, and return that table."""
    table = UpsertTable(run.path(name), stream.schema, key, order_by)
    run.for_each_batch(stream, table.upsert)
    return table.read(stream.sparkSession)
