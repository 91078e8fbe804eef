"""Find duplicate windows by comparing the bytes on either side of matching cores.

Each row represents all windows of one anchor. It holds the ``rank`` of their core, the flanking
bytes ``before`` (reversed) and ``after`` it, and ``slack``, the number of window bytes outside the
core.

Rows are sorted by rank and one flank, then compared in bounded batches, so no group of equal cores
has to fit in a single task. A window can match one in another batch only if it matches its batch's
first or last row on the sorted side. Those windows are re-sorted by the other flank. The few that
remain unresolved are deduplicated within each batch and counted across batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabfit.llm.rows import ROW_KEY
from tabfit.tables.workspace import ScratchDirectory

FLANKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(ROW_KEY, pa.int64()),
        "core_start": pa.int32(),
        "rank": pa.int64(),
        "slack": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema([*FLANKS_SCHEMA, ("start", pa.int32()), ("end", pa.int32())])
_OTHER_SIDE = {"before": "after", "after": "before"}


def find_repeated_ranges(
    flanks: DataFrame,
    window_size: int,
    scratch: ScratchDirectory,
    symbol_width: int = 1,
) -> DataFrame:
    """Return byte ranges (``ROW_KEY, start, end``) whose union is exactly the repeated windows.

    Windows, cores and flanks consist of whole symbols of ``symbol_width`` bytes.
    """
    ranges = []
    for side in ("after", "before"):
        result = scratch.store(
            _compare_by_side(flanks, side, window_size, symbol_width), "flanks"
        )
        ranges.append(
            result.where(F.col("start").isNotNull()).select(*ROW_KEY, "start", "end")
        )
        flanks = result.where(F.col("start").isNull()).select(*FLANKS_SCHEMA.names)
    start = F.col("core_start") - F.length("before")
    counts = flanks.withColumn(
        "n", F.count("*").over(Window.partitionBy("rank", *_OTHER_SIDE))
    )
    cross_batch_ranges = counts.where(F.col("n") > 1).select(
        *ROW_KEY, start, start + window_size
    )
    return ranges[0].union(ranges[1]).union(cross_batch_ranges)


def _compare_by_side(
    flanks: DataFrame, side: str, window_size: int, symbol_width: int
) -> DataFrame:
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_batch(batch, side, window_size, symbol_width)

    sort_keys = ["rank", side, _OTHER_SIDE[side], *ROW_KEY, "core_start"]
    sorted_df = flanks.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(compare_partition, from_arrow_schema(_RESULT_SCHEMA))


def _compare_batch(
    batch: pa.RecordBatch, side: str, window_size: int, symbol_width: int
) -> Iterator[pa.RecordBatch]:
    """Emit ranges for exact duplicates, then compare the distinct variants within each rank."""
    is_duplicate = np.logical_and.reduce(
        [_equals_previous(batch[name]) for name in ("rank", *_OTHER_SIDE)]
    )
    duplicates = batch.filter(is_duplicate | np.roll(is_duplicate, -1))
    yield _build_ranges(duplicates, side, *_depth_bounds(duplicates, side), window_size)

    variants = batch.filter(~is_duplicate)
    is_candidate = _equals_previous(variants["rank"])
    is_candidate |= np.roll(is_candidate, -1)
    is_candidate[[0, -1]] = True
    yield from _compare_variants(
        variants.filter(is_candidate), side, window_size, symbol_width
    )


def _compare_variants(
    batch: pa.RecordBatch, side: str, window_size: int, symbol_width: int
) -> Iterator[pa.RecordBatch]:
    """Compare windows at each depth (the number of bytes taken from the sorted side)."""
    other_side = _OTHER_SIDE[side]
    slack = batch["slack"].to_numpy()
    min_depth, max_depth = _depth_bounds(batch, side)
    lcp = _common_prefix_lengths(batch, side)
    order = pc.sort_indices(
        batch, [("rank", "ascending"), (other_side, "ascending")]
    ).to_numpy()
    required_depth = slack[order] - _common_prefix_lengths(
        batch.take(order), other_side
    )
    lcp_with_first = np.minimum.accumulate(np.append(max_depth[0], lcp[1:]))
    lcp_with_last = np.minimum.accumulate(np.append(lcp[1:], max_depth[-1])[::-1])[::-1]
    unresolved_depth = (
        np.maximum(lcp_with_first, lcp_with_last) // symbol_width * symbol_width
    )

    min_match_depth = np.full(len(batch), window_size)
    max_match_depth = np.full(len(batch), -1)
    inverse_order = np.argsort(order)
    unresolved_windows = []
    for depth in range(min_depth.min(), max_depth.max() + 1, symbol_width):
        active_rows = np.flatnonzero((min_depth <= depth) & (depth <= max_depth))
        side_group_ids = np.cumsum(lcp < depth)[active_rows]
        other_group_ids = np.cumsum(required_depth > depth)[inverse_order[active_rows]]
        groups = np.unique_all(side_group_ids * (len(batch) + 1) + other_group_ids)
        matched = active_rows[groups.counts[groups.inverse_indices] > 1]
        min_match_depth[matched], max_match_depth[matched] = (
            np.minimum(min_match_depth[matched], depth),
            depth,
        )
        if side == "before":
            distinct_rows = active_rows[groups.indices]
            unresolved_windows += [
                (row, depth)
                for row in distinct_rows[unresolved_depth[distinct_rows] >= depth]
            ]

    has_match = max_match_depth >= 0
    yield _build_ranges(
        batch.filter(has_match),
        side,
        min_match_depth[has_match],
        max_match_depth[has_match],
        window_size,
    )
    if side == "before":
        indices, depths = np.array(unresolved_windows).T
        yield _truncate_flanks(
            batch.take(indices), {side: depths, other_side: slack[indices] - depths}
        )
    else:
        is_unresolved = unresolved_depth >= min_depth
        yield _truncate_flanks(
            batch.filter(is_unresolved), {side: unresolved_depth[is_unresolved]}
        )


def _equals_previous(values: pa.Array) -> np.ndarray:
    return np.append(
        False, pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _depth_bounds(batch: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum number of bytes each row's windows take from ``side``."""
    side_lengths, other_lengths = (
        pc.binary_length(batch[name]).to_numpy() for name in (side, _OTHER_SIDE[side])
    )
    return batch["slack"].to_numpy() - other_lengths, side_lengths


def _common_prefix_lengths(batch: pa.RecordBatch, side: str) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each flank and the previous one.

    The value is -1 for the first row and wherever the ranks differ.
    """
    lengths = pc.binary_length(batch[side]).to_numpy()
    padded = np.array(batch[side].to_pylist(), f"S{lengths.max() + 1}")
    matrix = padded.view(np.uint8).reshape(len(batch), -1)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    return np.where(_equals_previous(batch["rank"]), np.append(0, lcp), -1)


def _build_ranges(
    batch: pa.RecordBatch,
    side: str,
    min_depth: np.ndarray,
    max_depth: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Build the byte range covered by each row's windows at ``min_depth`` and ``max_depth``.

    The two windows overlap in the core, so the range is contiguous.
    """
    if side == "after":
        min_depth, max_depth = (
            batch["slack"].to_numpy() - max_depth,
            batch["slack"].to_numpy() - min_depth,
        )
    core_start = batch["core_start"].to_numpy()
    bounds = {
        "start": core_start - max_depth,
        "end": core_start - min_depth + window_size,
    }
    return _build_result_batch(
        {name: batch[name] for name in ROW_KEY} | bounds, len(batch)
    )


def _truncate_flanks(
    batch: pa.RecordBatch, lengths: dict[str, np.ndarray]
) -> pa.RecordBatch:
    columns = dict(zip(batch.column_names, batch.columns))
    for side, limits in lengths.items():
        columns[side] = [
            flank[:n] for flank, n in zip(batch[side].to_pylist(), limits.tolist())
        ]
    return _build_result_batch(columns, len(batch))


def _build_result_batch(columns: dict, n_rows: int) -> pa.RecordBatch:
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, _RESULT_SCHEMA)
