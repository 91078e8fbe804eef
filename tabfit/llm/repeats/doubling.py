"""Distributed prefix doubling (Manber and Myers, 1993) that discards unique suffixes.

Suffixes are ranked by their first symbol, then by the pair of their rank and the rank 1, 2, 4, ...
symbols ahead. To avoid skew, each sort is range-partitioned with the position as the last key, so
a rank shared by a third of the corpus is spread over a third of the tasks.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabfit.tables.bounded import bigint_array
from tabfit.tables.workspace import ScratchDirectory

# A rank locates the first equal suffix in sort order: partition ID (high bits), then row index.
_ROW_BITS = 33
_PARTITION_BITS = 24
_SUFFIX_COLUMNS = ["doc", "position", "threshold"]
_RANKED_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "position": pa.int32(),
        "threshold": pa.int32(),
        "rank": pa.int64(),
        "border_key": pa.binary(),
    }
)


def rank_prefixes(suffixes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``doc, position, rank``, where suffixes matching up to their threshold share a rank.

    ``suffixes`` must have ``doc``, consecutive ``position`` values, the first ``symbol`` and a
    ``threshold``: the number of symbols to compare, at least 1 and at most the next position's
    threshold plus 1. Unique suffixes are dropped, except for a few at batch boundaries.
    """
    ranked, max_threshold = _rerank(suffixes, ["symbol"], scratch)
    finished = [ranked.where(F.col("threshold") == 1)]
    offset = 1
    while offset < max_threshold:
        ranked, max_threshold = _rerank(
            _pair_ranks(ranked, offset), ["rank", "next_rank", "step"], scratch
        )
        offset *= 2
        finished.append(ranked.where(F.col("threshold") <= offset))
    level_stride = 1 << (_ROW_BITS + _PARTITION_BITS)
    level_dfs = (
        df.select(
            "doc", "position", (F.col("rank") + level * level_stride).alias("rank")
        )
        for level, df in enumerate(finished)
    )
    return reduce(lambda a, b: a.union(b), level_dfs)


def _pair_ranks(ranked: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank with the rank up to ``offset`` symbols ahead.

    A suffix's final pair overlaps so that it ends at the threshold. The paired suffix is within
    the next ``offset`` rows of the document, unless it was dropped as unique.
    """
    doc_window = Window.partitionBy("doc").orderBy("position")
    target_position = F.col("position") + F.col("step")
    candidate_ranks = (
        F.when(
            F.lead("position", n).over(doc_window) == target_position,
            F.lead("rank", n).over(doc_window),
        )
        for n in range(1, offset + 1)
    )
    return (
        ranked.where(F.col("threshold") >= offset)
        .withColumn("step", F.least(F.lit(offset), F.col("threshold") - offset))
        .withColumn("next_rank", F.coalesce(*candidate_ranks))
        .where(F.col("next_rank").isNotNull())
    )


def _rerank(
    suffixes: DataFrame, keys: list[str], scratch: ScratchDirectory
) -> tuple[DataFrame, int]:
    """Re-rank suffixes by ``keys`` and return the non-unique ones and their maximum threshold.

    Only each partition's first and last keys are collected, to merge runs that span partitions.
    """
    sorted_df = (
        suffixes.select(*_SUFFIX_COLUMNS, *keys)
        .repartitionByRange(*keys, "doc", "position")
        .sortWithinPartitions(*keys)
    )
    local_ranks = scratch.store(
        sorted_df.mapInArrow(_rank_partition, from_arrow_schema(_RANKED_SCHEMA)),
        "ranks",
    )
    is_boundary = F.col("border_key").isNotNull()
    boundaries = sorted(
        local_ranks.where(is_boundary)
        .select("rank", "border_key", "threshold")
        .collect()
    )
    rank_by_key, first_ranks = {}, {}
    for rank, key, _ in boundaries:
        first_ranks.setdefault(
            rank >> _ROW_BITS, rank_by_key.setdefault(bytes(key), rank)
        )
    partitions = range(max(first_ranks, default=0) + 1)
    first_rank_lookup = bigint_array(
        first_ranks.get(partition, 0) for partition in partitions
    )
    in_first_run = F.col("rank") % (1 << _ROW_BITS) == 0
    rank = F.when(in_first_run, first_rank_lookup[F.shiftright("rank", _ROW_BITS)])
    ranked = local_ranks.where(~is_boundary).withColumn(
        "rank", rank.otherwise(F.col("rank"))
    )
    return ranked, max((boundary.threshold for boundary in boundaries), default=0)


def _rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, appending two rows with its boundary keys and maximum threshold."""
    first_rank = row_offset = TaskContext.get().partitionId() << _ROW_BITS
    first_key = last_key = None
    last_rank = max_threshold = 0
    for batch in batches:
        keys = np.column_stack(batch.drop_columns(_SUFFIX_COLUMNS).columns)
        is_run_start = np.append(
            keys[0].tobytes() != last_key, (keys[1:] != keys[:-1]).any(axis=1)
        )
        row_ids = np.arange(row_offset, row_offset + len(batch))
        ranks = np.maximum.accumulate(np.where(is_run_start, row_ids, last_rank))
        keep_mask = np.ones(len(batch), bool)
        keep_mask[1:-1] = ~(is_run_start[1:-1] & is_run_start[2:])
        filtered = batch.select(_SUFFIX_COLUMNS).filter(keep_mask)
        null_keys = pa.nulls(len(filtered), pa.binary())
        yield pa.record_batch(
            [*filtered.columns, ranks[keep_mask], null_keys], _RANKED_SCHEMA
        )
        row_offset += len(batch)
        max_threshold = max(max_threshold, filtered["threshold"].to_numpy().max())
        first_key = first_key or keys[0].tobytes()
        last_key = keys[-1].tobytes()
        last_rank = ranks[-1]
    if first_key:
        boundaries = [[first_rank, last_rank], [first_key, last_key]]
        yield pa.record_batch(
            [[None] * 2, [None] * 2, [max_threshold] * 2, *boundaries], _RANKED_SCHEMA
        )
