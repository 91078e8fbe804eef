"""Weighted SimHash fingerprinting and similarity search using only built-in DataFrame functions.

Fingerprinting follows Charikar (2002), and the search follows Manku, Jain and Das Sarma (2007).
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.texts import WORD_PATTERN
from tabfit.tables.bounded import bigint_array
from tabfit.tables.lookup import lookup_join
from tabfit.tables.workspace import ScratchDirectory, materialize

MAX_BUCKET_SIZE = 1024
_MAX_TERM_WEIGHT = 24
# Number of blocks in each hash table's key; the remaining blocks may contain differing bits.
_KEY_BLOCKS = 3
_BUCKET_KEY = ["mask", "key"]


def fingerprint_texts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and a bigint SimHash ``fingerprint`` of the ``text`` they identify.

    Terms are lowercased word bigrams, plus the last word on its own. Each occurrence is weighted
    by its length in bytes, capped at 24, because longer terms are rarer and more informative. The
    weight is added for each set bit of the term's hash and subtracted for each unset bit. A
    fingerprint bit is set if its total is positive, so null text or text with no words yields 0.
    Duplicate rows collapse into one row with the same fingerprint.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    tokens = texts.select(*keys, words).toDF(*key_aliases, "words")
    tokens = tokens.select("*", F.posexplode_outer("words").alias("position", "word"))
    next_word = F.get("words", F.col("position") + 1)
    length = F.zeroifnull(F.octet_length("word")) + F.zeroifnull(
        F.octet_length(next_word)
    )
    terms = tokens.select(
        *key_aliases,
        F.xxhash64("word", next_word).alias("hash"),
        F.least(length, F.lit(_MAX_TERM_WEIGHT)).cast("bigint").alias("weight"),
    )

    # Pack the positive weights for bits i and i + 32 into the two halves of one 64-bit sum.
    packed_sums = [
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {2**32 + 1}) * weight) AS votes_{bit}"
        )
        for bit in range(32)
    ]
    votes = terms.groupBy(*key_aliases).agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    bit_sums = (
        f"shiftright(votes_{bit % 32}, {bit & 32}) & {2**32 - 1}" for bit in range(64)
    )
    bits = (
        f"shiftleft(bigint(2 * ({bit_sum}) > total), {bit})"
        for bit, bit_sum in enumerate(bit_sums)
    )
    return votes.select(*key_aliases, F.expr(" | ".join(bits))).toDF(
        *keys, "fingerprint"
    )


def hamming_distance(left: str, right: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def hamming_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / 64


def as_hex(column: str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits, preserving the column name."""
    return F.lower(F.lpad(F.hex(column), 16, "0")).alias(column)


def find_similar_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``one, other, distance`` for all ``fingerprint`` pairs within a Hamming radius.

    Each pair of distinct values appears once, with ``one < other``; nulls are ignored. The bits are
    split into ``radius + 3`` blocks, so a matching pair agrees on at least three. Each combination
    of three blocks keys a hash table, and fingerprints are compared only within its buckets.
    Buckets larger than ``max_bucket_size`` are split recursively on their remaining bits, so no
    matches are lost.
    """
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    with ScratchDirectory(fingerprints.sparkSession) as scratch:
        pending = scratch.store(
            distinct.withColumn("mask", F.lit(0).cast("bigint")), "fingerprints"
        )
        masks, bucketed_dfs = [0], []
        while masks:
            entries = _assign_buckets(pending, masks, radius)
            can_split = F.bit_count(F.bitwise_not("mask")) >= radius + _KEY_BLOCKS
            sizes = entries.filter(can_split).groupBy(*_BUCKET_KEY).count()
            oversized = scratch.store(
                sizes.filter(F.col("count") > max_bucket_size), "crowded-buckets"
            )
            masks = [row.mask for row in oversized.select("mask").distinct().collect()]
            if masks:
                joined = lookup_join(
                    entries, oversized, _BUCKET_KEY, "fingerprint", "left"
                )
                pending = scratch.store(
                    joined.filter(F.isnotnull("count")).drop("count"), "crowd"
                )
                entries = joined.filter(F.isnull("count")).drop("count")
            bucketed_dfs.append(entries)

        tables = reduce(lambda a, b: a.unionByName(b), bucketed_dfs)
        left, right = (
            tables.withColumnRenamed("fingerprint", name) for name in ("one", "other")
        )
        pairs = left.join(right.hint("merge"), _BUCKET_KEY).filter(
            F.col("one") < F.col("other")
        )
        pairs = pairs.select(
            "one", "other", hamming_distance("one", "other").alias("distance")
        )
        return materialize(
            pairs.filter(F.col("distance") <= radius).distinct(), "similar-pairs"
        )


def count_neighbours(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``fingerprint, n_similar``, counting the other rows within the Hamming radius."""
    pairs = find_similar_fingerprints(fingerprints, radius)
    edges = pairs.select("one", "other").union(pairs.select("other", "one"))
    row_counts = fingerprints.groupBy(F.col("fingerprint").alias("other")).count()
    neighbours = edges.join(row_counts, "other").select(
        F.col("one").alias("fingerprint"), "count"
    )
    counts = neighbours.union(row_counts.select("other", F.col("count") - 1))
    return counts.groupBy("fingerprint").agg(F.sum("count").alias("n_similar"))


def _assign_buckets(
    fingerprints: DataFrame, masks: Iterable[int], radius: int
) -> DataFrame:
    """Assign each fingerprint a bucket in every table built on the bits outside its ``mask``.

    Masking out non-key blocks is equivalent to permuting the key blocks to the front and comparing
    prefixes.
    """
    child_masks = (
        F.when(F.col("mask") == m, bigint_array(_table_masks(m, radius))) for m in masks
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(F.coalesce(*child_masks)).alias("mask")
    )
    return entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _table_masks(parent_mask: int, radius: int) -> list[int]:
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    free_bits = [value for value in bit_values if not parent_mask & value]
    n_blocks = radius + _KEY_BLOCKS
    blocks = [sum(free_bits[i::n_blocks]) for i in range(n_blocks)]
    return [
        parent_mask + sum(key_blocks)
        for key_blocks in combinations(blocks, _KEY_BLOCKS)
    ]
