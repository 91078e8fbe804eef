"""Near-duplicate detection with SimHash, using an inverted index over the fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. Fingerprints are therefore indexed by position and byte value, matching bytes are counted
for each pair, and the Hamming distance is computed only for pairs that reach that minimum.

A single posting list would hold 1/256 of all fingerprints, so the index is sharded: each pair is
counted in the shard keyed by its first few matching bytes. Oversized shards are split on the next
matching byte.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.components import connected_components, with_component_id, with_root
from tabfit.llm.rows import ROW_KEY, join_on_row_key, row_key
from tabfit.llm.texts import offsets, make_text_udf, slice_by_size, to_utf8_bytes
from tabfit.tables.bounded import bigint_array
from tabfit.tables.lookup import lookup_join
from tabfit.tables.workspace import ScratchDirectory, materialize

MAX_SHARD_SIZE = 1024
_FIRST_SHARD_BYTES = 3
_POSTINGS_BATCH_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2**15
_HASH_SEED = 42
_SHARD_KEY = ["positions", "bytes"]


def simhash(shingle_words: int = 3, text_col: str = "text") -> Column:
    """Return a bigint SimHash: the bits set in over half of the XXH64 hashes of a text's shingles.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined by
    spaces. Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(compute_fingerprints, "bigint")(to_utf8_bytes(text_col))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and blank
    texts have fingerprint 0, which is matched like any other value.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_nodes, roots = _build_components(docs, shingle_words, max_distance, scratch)
        groups = with_component_id(doc_nodes.select("doc_id", "node"), roots, "doc_id")
    return groups.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the smallest id, nulls last."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_nodes, roots = _build_components(docs, shingle_words, max_distance, scratch)
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
        )
        representatives = (
            with_root(doc_nodes, roots, "doc_id")
            .groupBy("root")
            .agg(first_row.alias("first"))
        )
        representatives = materialize(
            representatives.select("first.*").select(*ROW_KEY), "kept-documents"
        )
    return join_on_row_key(docs, representatives, "inner", once=True)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDirectory,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return the pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair appears once, in columns ``one, other``. A shard exceeds ``max_shard_size`` only when
    all its fingerprints already share the minimum number of bytes, in which case it holds at most
    ``256 ** max_distance`` fingerprints.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("Shared bytes are guaranteed only for distances from 0 to 7")
    min_shared_bytes = 8 - max_distance
    initial_depth = min(_FIRST_SHARD_BYTES, min_shared_bytes)
    position_sets = combinations(range(initial_depth + max_distance), initial_depth)
    initial_masks = F.lit(
        [sum(1 << position for position in positions) for positions in position_sets]
    )
    entries = _assign_shards(
        fingerprints.select("fingerprint").distinct(), initial_masks
    )
    index = entries.limit(0)
    for depth in range(initial_depth, min_shared_bytes):
        shard_sizes = entries.groupBy(*_SHARD_KEY).count()
        oversized_shards = scratch.store(
            shard_sizes.filter(F.col("count") > max_shard_size), "crowded-shards"
        )
        if oversized_shards.isEmpty():
            break
        with_counts = lookup_join(
            entries, oversized_shards, _SHARD_KEY, "fingerprint", "left"
        )
        index = index.unionByName(with_counts.filter(F.isnull("count")).drop("count"))
        position_bits = F.lit(
            [1 << position for position in range(depth + max_distance + 1)]
        )
        higher_bits = F.filter(position_bits, lambda bit: bit > F.col("positions"))
        child_masks = F.transform(higher_bits, lambda bit: bit + F.col("positions"))
        entries = scratch.store(
            _assign_shards(with_counts.filter(F.isnotnull("count")), child_masks),
            "shards",
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in _rebatch_by_shard(batches):
            yield from _search_shards(shards, max_distance)

    sorted_index = (
        index.unionByName(entries)
        .repartition(*_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
    )
    return sorted_index.select(*_SHARD_KEY, "fingerprint").mapInArrow(
        search_partition, "one bigint, other bigint"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_components(
    docs: DataFrame, shingle_words: int, max_distance: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint as its ``node``, and the nodes' connected components."""
    doc_nodes = docs.select("doc_id", *row_key(), simhash(shingle_words).alias("node"))
    doc_nodes = scratch.store(doc_nodes, "fingerprints")
    edges = find_similar_pairs(
        doc_nodes.select(F.col("node").alias("fingerprint")), max_distance, scratch
    )
    return doc_nodes, connected_components(edges, scratch)


def _assign_shards(fingerprints: DataFrame, position_masks: Column) -> DataFrame:
    """Emit a row per fingerprint and 8-bit position mask, keyed by the bytes the mask selects."""
    flags = np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little")
    byte_masks = bigint_array((flags * 0xFF).view("<i8").tolist())
    entries = fingerprints.select(
        "fingerprint", F.explode(position_masks).alias("positions")
    )
    return entries.withColumn(
        "bytes", F.col("fingerprint").bitwiseAND(byte_masks[F.col("positions")])
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into matrices that contain only complete shards."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([pending, np.column_stack(batch.columns)])
        last_shard_start = (rows[:, :2] == rows[-1, :2]).all(axis=1).argmax()
        if last_shard_start:
            yield rows[:last_shard_start]
        pending = rows[last_shard_start:]
    if len(pending):
        yield pending


def _search_shards(rows: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    min_shared_bytes = 8 - max_distance
    positions = rows[:, 0]
    fingerprints = rows[:, 2].astype("<i8")
    shard_ids = np.cumsum(np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)
    # Shard key bytes always match, so they need no posting lists. If they alone reach the minimum,
    # index one of them so that every pair in the shard is still generated.
    without_lowest_bit = positions & (positions - 1)
    unindexed = np.where(
        np.bitwise_count(positions) < min_shared_bytes, positions, without_lowest_bit
    )
    index = [
        _Postings(shard_ids << 8 | byte_values[:, i], (unindexed >> i) & 1 == 0)
        for i in range(8)
    ]

    for queries in slice_by_size(
        sum(postings.n_later for postings in index), _POSTINGS_BATCH_SIZE
    ):
        candidate_pairs = np.concatenate(
            [postings.later_pairs(queries) for postings in index]
        )
        pairs, match_counts = np.unique(candidate_pairs, return_counts=True)
        left, right = np.divmod(pairs, len(rows))
        meets_minimum = (
            match_counts + np.bitwise_count(unindexed[left]) >= min_shared_bytes
        )
        left = left[meets_minimum]
        right = right[meets_minimum]

        shared_mask = np.packbits(
            byte_values[left] == byte_values[right], axis=1, bitorder="little"
        )[:, 0]
        non_key_mask = shared_mask & ~positions[left]
        is_canonical_shard = (non_key_mask == 0) | (
            (non_key_mask & -non_key_mask) > positions[left]
        )
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        is_match = is_canonical_shard & (distance <= max_distance)
        yield pa.record_batch(
            {
                "one": fingerprints[left[is_match]],
                "other": fingerprints[right[is_match]],
            }
        )


class _Postings:
    """Posting lists for one byte position, grouping the rows that share a key."""

    def __init__(self, keys: np.ndarray, is_indexed: np.ndarray):
        self._rows = np.argsort(keys, kind="stable")
        self._places = np.argsort(self._rows)
        list_ends = np.searchsorted(keys[self._rows], keys, "right")
        self.n_later = (list_ends - self._places - 1) * is_indexed

    def later_pairs(self, queries: slice) -> np.ndarray:
        """Pair each query row with every later row in its posting list, as one integer per pair."""
        counts = self.n_later[queries]
        left = np.repeat(np.arange(queries.start, queries.stop), counts)
        right_offsets = (
            np.arange(len(left)) - np.repeat(offsets(counts)[:-1], counts) + 1
        )
        return left * len(self._rows) + self._rows[self._places[left] + right_offsets]
