"""Near-duplicate detection for embeddings using collision-counting locality-sensitive hashing.

Two vectors *collide* on a random projection if one lies in a window centred on the other (Huang
et al., 2015). Similar vectors collide on most projections, so only pairs that reach a minimum
collision count are verified.

A window holds a fixed fraction of the vectors, so counting over a whole group would be quadratic.
Vectors are therefore partitioned into cells (LSH buckets) by their signs on additional projections,
using enough independent hash tables to preserve recall. Oversized cells, caused by large clusters
of near-duplicates, are split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.components import (
    connected_components,
    find_local_roots,
    with_component_id,
)
from tabfit.tables.lookup import lookup_join, salted_join
from tabfit.tables.workspace import ScratchDirectory

_PAIR_BATCH_SIZE = 2**14
_QUERY_BATCH_SIZE = 128
_CELL_KEY = ["space", "table", "code"]


@dataclass(frozen=True)
class LshParams:
    """LSH parameters that achieve the target recall for pairs at the similarity threshold."""

    threshold: float
    n_projections: int
    half_window: float
    min_collisions: int
    n_tables: int
    n_signs: int
    seed: int

    @classmethod
    def of(
        cls,
        threshold: float,
        recall: float,
        n_projections: int,
        n_signs: int,
        seed: int,
    ) -> Self:
        """Derive parameters, splitting the miss rate evenly between bucketing and counting."""
        max_miss_rate = (1 - recall) / 2
        same_cell_prob = (1 - math.acos(threshold) / math.pi) ** n_signs
        n_tables = (
            math.ceil(math.log(max_miss_rate, 1 - same_cell_prob)) if n_signs else 1
        )
        # Unit vectors differ on a Gaussian projection with their distance as standard deviation.
        n_sigmas = 1.5
        collision_prob = math.erf(n_sigmas / math.sqrt(2))
        collision_pmf = [
            math.comb(n_projections, n)
            * collision_prob**n
            * (1 - collision_prob) ** (n_projections - n)
            for n in range(n_projections)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(collision_pmf), max_miss_rate, "right")
        )
        half_window = n_sigmas * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold,
            n_projections,
            half_window,
            min_collisions,
            n_tables,
            n_signs,
            seed,
        )

    def projections(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project the vectors for collision counting, returning one row per projection."""
        rng = np.random.default_rng([self.seed, 0])
        return (
            rng.standard_normal((self.n_projections, unit_vectors.shape[1]))
            @ unit_vectors.T
        )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash code of each vector's cell in each table."""
        rng = np.random.default_rng([self.seed, 1])
        planes = rng.standard_normal(
            (unit_vectors.shape[1], self.n_tables * self.n_signs)
        )
        signs = (unit_vectors @ planes > 0).reshape(
            len(unit_vectors), self.n_tables, self.n_signs
        )
        return signs @ 2 ** np.arange(self.n_signs)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    recall: float = 0.999,
    n_projections: int = 40,
    cell_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if their cosine similarity, computed in
    double precision, is at least ``threshold``. There are no false positives, and a pair exactly
    at the threshold is found with probability ``recall``. ``n_links`` counts the other directly
    linked rows, ``component_id`` is the minimum id in the connected component, and ``kept`` is
    true if that is the row's own id (always false for a null id).

    A row with a null label, or whose vector is null, zero or has a null or non-finite element,
    has no links. Identical vectors, including duplicate rows, are deduplicated before the search
    and are all linked to each other.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < n_projections < 256):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, with 1 to 255 projections"
        )
    space = F.struct("label", F.size("embedding").alias("length")).alias("space")
    with ScratchDirectory(vectors.sparkSession) as scratch:
        df = vectors.select(
            "vec_id", "embedding", space, _is_valid_vector().alias("usable")
        )
        df = scratch.store(df.withColumn("node", _node_id()), "vectors")
        distinct = (
            df.filter("usable")
            .groupBy("node")
            .agg(F.first("space"), F.first("embedding"), F.count("*"))
            .toDF("node", "space", "embedding", "copies")
        )
        distinct = scratch.store(distinct, "distinct-vectors")
        max_group_size = (
            distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 1
        )
        n_signs = max(0, math.ceil(math.log2(max_group_size / cell_size)))
        params = LshParams.of(threshold, recall, n_projections, n_signs, seed)

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, params)

        tiles = _assign_tiles(distinct, params, cell_size, scratch).groupBy(
            *_CELL_KEY, "low", "high"
        )
        matches = tiles.applyInArrow(search, "node binary, root binary, n bigint")
        matches = scratch.store(matches, "links")
        counts = matches.select("node", "n").union(
            distinct.select("node", F.col("copies") - 1)
        )
        counts = scratch.store(
            counts.groupBy("node").agg(F.sum("n").alias("n")), "link-counts"
        )
        roots = connected_components(matches.select("node", "root"), scratch)
        with_counts = salted_join(
            df.select("vec_id", "node"), counts, ["node"], "vec_id", "left"
        )
        components = with_component_id(
            scratch.store(with_counts, "counted"), roots, "vec_id"
        )
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    n_links = F.zeroifnull("n").alias("n_links")
    return components.select(
        "vec_id", n_links, "component_id", is_canonical.alias("kept")
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _node_id() -> Column:
    """Return a 16-byte hash of the label and vector, or a unique 8-byte id for an invalid row."""

    def to_bytes(*values: Column) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(value), 16, "0") for value in values)))

    digest = to_bytes(
        *(F.xxhash64(F.lit(salt), "space", "embedding") for salt in range(2))
    )
    return F.when(F.col("usable"), digest).otherwise(
        to_bytes(F.monotonically_increasing_id())
    )


def _assign_tiles(
    vectors: DataFrame, params: LshParams, cell_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Replicate vectors per table and tile; a tile pairs a cell's block with itself or another."""

    @F.arrow_udf("array<bigint>")
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        codes = np.empty((len(embeddings), params.n_tables), np.int64)
        for length in np.unique(lengths):
            length_mask = lengths == length
            matrix, norms = _scale_embeddings(embeddings.filter(length_mask))
            codes[length_mask] = params.codes(matrix / norms[:, np.newaxis])
        return pa.array(list(codes))

    hashed = scratch.store(
        vectors.withColumn("codes", compute_codes("embedding")), "routed"
    )
    entries = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    cells = entries.groupBy(*_CELL_KEY).count().filter(F.col("count") > 1)
    entries = lookup_join(entries, scratch.store(cells, "cells"), _CELL_KEY, "node")
    n_blocks = F.ceil(F.col("count") / cell_size)
    return (
        entries.withColumn("block", F.pmod(F.hash("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("count", "partner")
    )


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled row vectors and norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _search_tile(tile: pa.Table, params: LshParams) -> pa.Table:
    """Return the local component root and linked row count for each matched vector in a tile.

    A pair that shares a cell in several tables is counted only in the first.
    """
    matrix, norms = _scale_embeddings(tile["embedding"].combine_chunks())
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    codes = (
        tile["codes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, :table]
    )
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    queries = np.flatnonzero(blocks == low)
    targets = np.flatnonzero(blocks == high)
    projections = params.projections(matrix / norms[:, np.newaxis])

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for left, right in _find_candidate_pairs(projections, queries, targets, params):
        is_new_pair = ((low != high) | (left < right)) & (
            codes[left] != codes[right]
        ).all(axis=1)
        left, right = left[is_new_pair], right[is_new_pair]
        cosines = np.vecdot(matrix[left], matrix[right]) / (norms[left] * norms[right])
        left, right = (
            indices[cosines >= params.threshold] for indices in (left, right)
        )
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = find_local_roots(len(tile), roots[left], roots[right])[roots]
    result = pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "n": n_links}
    )
    return result.filter(n_links > 0)


def _find_candidate_pairs(
    projections: np.ndarray, queries: np.ndarray, targets: np.ndarray, params: LshParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and target indices that collide at least ``min_collisions`` times."""
    rank_dtype = np.min_scalar_type(len(targets))
    half_window = params.half_window
    windows = []
    for projection in projections:
        order = np.argsort(projection[targets])
        lower = np.searchsorted(
            projection[targets][order], projection[queries] - half_window
        )
        upper = np.searchsorted(
            projection[targets][order], projection[queries] + half_window, "right"
        )
        windows.append(
            [
                array.astype(rank_dtype)
                for array in (np.argsort(order), lower, upper - lower)
            ]
        )

    for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        collisions = np.zeros((len(queries[query_slice]), len(targets)), np.uint8)
        for ranks, lower, width in windows:
            # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
            in_window = (
                ranks - lower[query_slice, np.newaxis] < width[query_slice, np.newaxis]
            )
            collisions += in_window.view(np.uint8)
        query_idx, target_idx = np.nonzero(collisions >= params.min_collisions)
        for pair_start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            pair_slice = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            yield queries[query_slice][query_idx[pair_slice]], targets[
                target_idx[pair_slice]
            ]
