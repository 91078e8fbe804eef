import random
from itertools import combinations, zip_longest

import pytest
import xxhash

from tabfit.llm.fingerprints import (
    fingerprint_texts,
    count_neighbours,
    find_similar_fingerprints,
)
from tabfit.llm.queries import near_copy_components
from tabfit.llm.simhash_dedup import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tabfit.tables.bounded import create_local_df
from tabfit.tables.workspace import ScratchDirectory
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    edge_case_rows,
    random_text,
    min_component_ids,
    table,
)
from tests.support import assert_same_rows, physical_plan, settings


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(weighted_hashes):
    bit_sums = (
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum((total > 0) << bit for bit, total in enumerate(bit_sums))
    )


def weighted_fingerprint(text):
    words = (text or "").lower().encode().split()
    terms = []
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        digest = xxhash.xxh64_intdigest(word, 42)
        digest = xxhash.xxh64_intdigest(next_word, digest) if next_word else digest
        terms.append((digest, min(len(word + next_word), 24)))
    return simhash(terms)


def shingle_groups(rows):
    """Return each row's id, fingerprint and component id by comparing all pairs."""
    fingerprints = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
        fingerprints.append(
            simhash([(xxhash.xxh64_intdigest(b" ".join(s), 42), 1) for s in shingles])
        )
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, fingerprints, min_component_ids(ids, edges)))


@pytest.fixture(scope="module")
def crowd():
    """Return fingerprints that mostly cluster, differing only at a few shared bit positions."""
    rng = random.Random(0)
    center = rng.getrandbits(64)
    bits = [0, 1, 2, 9, 17, 30, 31, 44, 50, 55, 62, 63]
    cluster = [
        center ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 4)))
        for _ in range(250)
    ]
    return [
        to_signed_int64(value)
        for value in cluster + [rng.getrandbits(64) for _ in range(50)] + [0, 3]
    ]


def pairs_within_radius(values, radius):
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    )
    return [pair for pair in pairs if pair[2] <= radius]


def test_computes_weighted_simhash_without_python_udfs(spark):
    rows = [
        (0, "The cat. THE CAT."),
        (1, random_text(0, 300)),
        *dict(edge_case_rows(2)).items(),
    ]
    result_df = fingerprint_texts(
        table(spark, [*rows, rows[1]]), ["doc_id", "position"]
    )
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    assert_same_rows(
        result_df, [(key, "position", weighted_fingerprint(text)) for key, text in rows]
    )


@pytest.mark.parametrize("radius, max_bucket", [(2, 20), (3, 1000)])
def test_block_tables_find_all_pairs_within_radius(spark, crowd, radius, max_bucket):
    fingerprints_df = create_local_df(
        spark, [(value,) for value in [*crowd, None]], "fingerprint bigint"
    )
    pairs_df = find_similar_fingerprints(fingerprints_df, radius, max_bucket)
    assert_same_rows(pairs_df, pairs_within_radius(crowd, radius))


def test_neighbour_counts_include_identical_fingerprints(spark):
    fingerprints_df = create_local_df(
        spark, [(0,), (0,), (1,), (7,), (-1,)], "fingerprint bigint"
    )
    assert_same_rows(
        count_neighbours(fingerprints_df, 2), [(0, 2), (1, 3), (7, 1), (-1, 0)]
    )


@pytest.mark.parametrize("radius, max_shard", [(2, 3), (3, 1000)])
def test_byte_index_finds_each_similar_pair_once(spark, crowd, radius, max_shard):
    fingerprints_df = create_local_df(
        spark, [(value,) for value in crowd], "fingerprint bigint"
    )
    with settings(spark, SMALL_BATCH_CONF), ScratchDirectory(spark) as scratch:
        pairs = find_similar_pairs(
            fingerprints_df, radius, scratch, max_shard
        ).collect()
    assert_same_rows(
        map(sorted, pairs), [pair[:2] for pair in pairs_within_radius(crowd, radius)]
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    original = random_text(0, 1500)
    variants = [f"{original} {random_text(n, n)}" for n in range(1, 12)]
    rows = [*enumerate([*variants, original, "TWO words", "two\nwords"])]
    rows += [*edge_case_rows(100), (None, "one")]
    docs_df = table(spark, rows)
    expected = shingle_groups(rows)
    assert len({fingerprint for _, fingerprint, group in expected if group == 0}) > 1
    assert_same_rows(group_near_duplicates(docs_df), expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # Two different texts share id 106, and each forms its own group.
    assert_same_rows(
        deduped_df.select("doc_id"), [(106,), *{(group,) for _, _, group in expected}]
    )


def test_report_matches_brute_force(small_tables):
    rows = [(doc["doc_id"], doc["text"]) for doc in small_tables.rows("documents")]
    expected = [
        (key, f"{value % 2**64:016x}", group)
        for key, value, group in shingle_groups(rows)
    ]
    assert_same_rows(small_tables.run(near_copy_components), expected)
