"""Assign row indices to tables that are too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import quoted
from tabfit.tables.bounded import bigint_array
from tabfit.tables.workspace import materialize

_DUPLICATES_PER_CHUNK = 1000
_ROWS_PER_PARTITION = 100_000


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based bigint row index. ``order_by`` must not have ties.

    An unpartitioned window would sort everything in one task. Instead, each range partition is
    sorted and indexed independently, then offset by the row counts of the preceding partitions.
    Only one summary row per shuffle partition is collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    starts = accumulate((n_rows for _, n_rows, _ in partition_stats), initial=0)
    offsets = {
        pid: start - first_id
        for (pid, _, first_id), start in zip(partition_stats, starts)
    }
    offset_array = bigint_array(
        offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        index_col, F.col("_id") + offset_array[F.col("_range")]
    ).drop("_range", "_id")


def with_duplicate_index(
    df: DataFrame, index_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Add a zero-based bigint index within each group of identical rows.

    Duplicates are counted, repartitioned in chunks and exploded again, so a heavily duplicated row
    is spread across tasks. Each output partition holds the same rows in the same order regardless
    of the input partitioning. By default ``n_partitions`` is derived from the row count: Spark
    would size partitions by the unexploded chunks and leave millions of duplicates to one task.
    """
    n_partitions = n_partitions or df.count() // _ROWS_PER_PARTITION + 1
    row_struct = F.struct(*map(quoted, df.columns)).alias("row")
    chunk_starts = F.sequence(
        F.lit(0), F.col("count") - 1, F.lit(_DUPLICATES_PER_CHUNK)
    )
    chunks_df = (
        df.groupBy(row_struct).count().withColumn("first", F.explode(chunk_starts))
    )
    partitioned_df = chunks_df.repartition(n_partitions, "row", "first")
    chunk_end = F.least(F.col("first") + _DUPLICATES_PER_CHUNK, "count") - 1
    indices = F.explode(F.sequence("first", chunk_end)).alias(index_col)
    return partitioned_df.sortWithinPartitions(F.xxhash64("row", "first")).select(
        "row.*", indices
    )
