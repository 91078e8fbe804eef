import math

import numpy as np
import pytest

from tabfit.llm.embedding_dedup import find_near_duplicate_vectors
from tabfit.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import min_component_ids, table
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows, threshold):
    blocks, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            blocks.setdefault((label, len(values)), {})[index] = (
                values / np.linalg.norm(values)
            )
    for block in blocks.values():
        indices, unit_vectors = list(block), np.array(list(block.values()))
        similar_pairs = np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        )
        edges += [(indices[left], indices[right]) for left, right in similar_pairs]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    roots = min_component_ids(ids, edges)
    return [
        (i, n, root, i is not None and i == root)
        for i, n, root in zip(ids, degrees, roots)
    ]


def test_matches_brute_force_with_hash_tables_and_tiling(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + rng.normal(0, 0.02, (120, 16))
    chain = [[math.cos(step / 5), math.sin(step / 5)] for step in range(8)]
    vectors = [
        *cluster.tolist(),
        *rng.normal(size=(80, 16)).tolist(),
        *[cluster[0].tolist()] * 5,
    ]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    extreme = [[1e300, 1e299], [1e-300, 1e-301]]
    rows = [
        (n, vector, 1)
        for n, vector in enumerate([*vectors, *chain, *invalid, *extreme])
    ]
    rows += [(900, chain[0], 2), (901, chain[0], None), (902, chain[0], None), rows[3]]
    rows += [(None, chain[1], 1), (None, chain[1], 3)]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), 0.93, cell_size=40
    )
    assert_same_rows(result_df, brute_force_dedup(rows, 0.93))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    rows = []
    for pair_id in range(600):
        anchor, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair_id % 2 else -1e-9)
        neighbour = cosine * anchor + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(pair_id, anchor.tolist(), 0), (1000 + pair_id, neighbour.tolist(), 0)]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), 0.93, cell_size=200
    )
    matched_ids = [row.vec_id for row in result_df.filter("n_links > 0").collect()]
    assert all(vec_id % 2 for vec_id in matched_ids) and len(matched_ids) >= 0.99 * 600


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_near_duplicate_vectors(table(spark, [], SCHEMA), 1.5)


def test_report_matches_brute_force(tables):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in tables.rows("embeddings")
    ]
    assert_same_rows(
        tables.run(near_duplicate_embeddings), brute_force_dedup(rows, 0.93)
    )
