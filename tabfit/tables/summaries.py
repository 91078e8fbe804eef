"""Aggregate a table into one fixed-size summary, such as a covariance matrix or model weights."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16


def tree_aggregate[T](
    df: DataFrame,
    summarize_batches: Callable[[Iterable[pa.RecordBatch]], Iterable[T]],
    merge: Callable[[T, T], T],
    fan_in: int = FAN_IN,
) -> T | None:
    """Merge the summaries that ``summarize_batches`` yields for each partition.

    Summaries are merged level by level, so neither a task nor the driver receives more than
    ``fan_in`` of them, regardless of the partition count. Returns None if there are no summaries.
    """

    def merge_and_serialize(summaries: Iterable) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        for first in summaries:
            merged = reduce(merge, summaries, first)
            yield pa.record_batch({"summary": [cloudpickle.dumps(merged)]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator:
        for batch in batches:
            yield from map(cloudpickle.loads, batch["summary"].to_pylist())

    def reduce_partitions(input_df: DataFrame, to_summaries: Callable) -> DataFrame:
        merged_df = input_df.mapInArrow(
            lambda batches: merge_and_serialize(to_summaries(batches)), "summary binary"
        )
        return merged_df.withColumn("task", F.spark_partition_id())

    level_df = leaf_df = reduce_partitions(df, summarize_batches).persist()
    try:
        max_partition_id = leaf_df.agg(F.max("task")).first()[0]
        if max_partition_id is None:
            return None
        while max_partition_id >= fan_in:
            max_partition_id //= fan_in
            parent_id = (F.col("task") / fan_in).cast("int")
            level_df = reduce_partitions(
                level_df.repartitionById(max_partition_id + 1, parent_id), deserialize
            )
        return reduce(
            merge, (cloudpickle.loads(row.summary) for row in level_df.collect())
        )
    finally:
        leaf_df.unpersist()
