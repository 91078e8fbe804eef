"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabfit.sources.quarantine import Screened
from tabfit.tables.versions import VersionedTable
from tabfit.tables.workspace import new_run_path

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keep unbounded state on disk, and upload only each batch's state changes to the checkpoint.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, output location and trigger of a streaming query.

    By default the query processes all available data and returns. With an ``interval`` such as
    ``"10 seconds"`` it runs until it is stopped. In both cases, a later run on the same
    folder resumes from the checkpoint. ``settings`` are Spark settings for this query only;
    values set on the session take precedence.
    """

    folder: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Self:
        """Create a run with no prior checkpoint, in a new directory on shared storage."""
        return cls(new_run_path(spark, name))

    def with_state_on_disk(self) -> Self:
        """Return a copy that uses the RocksDB state store, for queries with unbounded state."""
        return replace(self, settings={**_ROCKSDB_STATE_CONF, **self.settings})

    def path(self, name: str) -> str:
        """Return the path of the table ``name`` within this run."""
        return f"{self.folder}/{name}"

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each batch and its id. It must be idempotent to allow replays."""
        self._execute(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(handler),
        )

    def append(self, parsed: Screened, name: str) -> Screened:
        """Append valid and quarantined lines to the table ``name`` and return its full contents.

        Both are partitions of one file sink, so each batch commits them atomically.
        """
        stream, path = parsed.lines, self.path(name)
        writer = stream.writeStream.format("parquet").partitionBy("outcome")
        self._execute(stream.sparkSession, writer.option("path", path))
        return Screened(stream.sparkSession.read.schema(stream.schema).parquet(path))

    def publish(
        self,
        agg_df: DataFrame,
        name: str,
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Publish a small streaming aggregate as the table ``name`` after each batch.

        Spark's state store maintains the aggregate across batches. ``finalize`` can apply
        operations that streaming does not support before publishing. Returns the latest snapshot.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            snapshot_df = finalize(batch_df) if finalize else batch_df
            VersionedTable(batch_df.sparkSession, self.path(name)).publish(snapshot_df)

        self.for_each_batch(agg_df, publish_batch, mode="complete")
        return VersionedTable(agg_df.sparkSession, self.path(name)).latest()

    def _execute(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.path("checkpoint")
        )
        with _default_conf(spark, self.settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _default_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings the session has not set. Queries started meanwhile keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
