"""Deterministic train, validation and test splits.

``DataFrame.randomSplit`` sorts every partition, and its assignments change with the partitioning.
These splits give the same result on any cluster. A keyed split is a simple filter in both batch
and streaming queries; a keyless split requires a shuffle to distinguish duplicate rows.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.hashing import md5_bucket, hash_to_uniform
from tabfit.functions.values import column
from tabfit.tables.columns import unique_column_name
from tabfit.tables.numbering import with_duplicate_index
from tabfit.tables.workspace import materialize

# Default seed for splitting and sampling, and default train/test weights.
SEED = 12345
TRAIN_TEST = {"train": 70, "test": 30}
# Hold out 10% for testing and split the rest 80/20 for tuning.
FIT_VALIDATION_TEST = {"fit": 72, "validation": 18, "test": 10}
# Whole-percentage weights use 100 buckets; other weights use the full non-negative int range.
_PERCENTS, _FINE_BUCKETS = 100, 2**31


def with_hash_split(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = SEED,
) -> DataFrame:
    """Add the hash ``bucket`` of the keys and the name of the ``split`` it is assigned to.

    Rows with equal keys go to the same split. Weights are normalized, and each split gets a
    proportional range of buckets in the order given.
    """
    bucket, n_buckets = _hash_bucket(keys, weights, seed)
    split_expr = _assign_split(F.col("bucket"), weights, n_buckets)
    return df.withColumn("bucket", bucket).withColumn("split", split_expr)


def split_by_key_hash(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Split by key hash and return one DataFrame per split, each with the schema of ``df``."""
    bucket, n_buckets = _hash_bucket(keys, weights, seed)
    return {
        name: df.filter(_assign_split(bucket, weights, n_buckets) == name)
        for name in weights
    }


def with_random_split(
    df: DataFrame, weights: Mapping[str, float] = TRAIN_TEST, seed: int = SEED
) -> DataFrame:
    """Assign each row a ``split`` independently by normalized weight and materialize the result.

    No key is required. The assignment is seeded by the row's values and its index among duplicates.
    """
    duplicate_index_col = unique_column_name(df, "copy")
    random_value = hash_to_uniform(
        [*map(column, df.columns), F.col(duplicate_index_col)], seed
    )
    split_df = with_duplicate_index(df, duplicate_index_col).withColumn(
        "split", _assign_split(random_value, weights, 1)
    )
    return materialize(split_df.drop(duplicate_index_col), "random-split")


def part(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``names``."""
    return df.filter(F.col("split").isin(*names))


def _hash_bucket(
    keys: Sequence[str], weights: Mapping[str, float], seed: int
) -> tuple[Column, int]:
    """Return the hash bucket expression and the number of buckets."""
    if not keys:
        raise ValueError("A keyed split needs at least one key column")
    is_whole_percent = all(
        (_PERCENTS * boundary).is_integer() for boundary in _split_boundaries(weights)
    )
    n_buckets = _PERCENTS if is_whole_percent else _FINE_BUCKETS
    return md5_bucket([column(key) for key in keys], seed, n_buckets), n_buckets


def _split_boundaries(weights: Mapping[str, float]) -> list[Fraction]:
    """Return each split's upper bound as an exact cumulative fraction of the total weight."""
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if len(exact_weights) < 2 or min(exact_weights) < 0 or sum(exact_weights) == 0:
        raise ValueError(
            f"A split needs two or more weights, none negative, not all 0: {weights}"
        )
    return [cumulative / sum(exact_weights) for cumulative in accumulate(exact_weights)]


def _assign_split(
    position: Column, weights: Mapping[str, float], upper_bound: int
) -> Column:
    """Map a position in [0, upper_bound) to its split name."""
    *leading, last = zip(weights, _split_boundaries(weights), strict=True)
    split_expr = F.lit(last[0])
    for name, boundary in reversed(leading):
        split_expr = F.when(position < float(upper_bound * boundary), name).otherwise(
            split_expr
        )
    return split_expr
