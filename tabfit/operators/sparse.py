"""Transformations on sparse examples that preserve sparsity.

An example is a row with ``label``, ``feature_indices`` (sorted, zero-based) and ``feature_values``.
Features not stored in a row are implicit zeros.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.vectors import array_literal, numeric_array, sparse_vector
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index
from tabfit.tables.workspace import materialize

# Inline per-feature values in the query plan up to this many features; use a join above it.
MAX_INLINE_FEATURES = 65_536
# Up to this many features, unused indices cost less than a compaction pass.
_MAX_UNCOMPACTED_FEATURES = 512


def to_sparse_examples(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Convert numeric columns to sparse examples with every feature stored explicitly."""
    indices = F.lit(list(range(len(feature_cols))))
    return df.withColumns(
        {"feature_indices": indices, "feature_values": numeric_array(feature_cols)}
    )


def count_features(examples: DataFrame) -> int:
    """Return the minimum vector size that fits every example."""
    return examples.agg(F.max(F.array_max("feature_indices")) + 1).first()[0] or 0


def with_vectors(examples: DataFrame, n_features: int) -> DataFrame:
    """Add a ``features`` column containing each example as a sparse Spark ML vector."""
    vector = sparse_vector(
        n_features, F.col("feature_indices"), F.col("feature_values")
    )
    return examples.withColumn("features", vector)


def profile_features(examples: DataFrame) -> DataFrame:
    """Compute the non-zero count, mean, sample standard deviation and range per stored feature.

    Only explicit entries are aggregated. Implicit zeros are merged into the statistics afterwards
    as a single group of known size.
    """
    # Prepend sentinel feature -1 to every example to get the row count in the same pass.
    entries = F.arrays_zip(
        F.array_prepend("feature_indices", -1).alias("feature_index"),
        F.array_prepend("feature_values", 0.0).alias("value"),
    )
    value = F.col("value")
    by_feature = examples.select(F.inline(entries)).groupBy("feature_index")
    explicit_stats = materialize(
        by_feature.agg(
            F.count(value).alias("n_listed"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.avg(value).alias("listed_mean"),
            F.var_pop(value).alias("listed_variance"),
            F.min(value).alias("listed_min"),
            F.max(value).alias("listed_max"),
        ),
        "features",
    )
    n_rows = (
        explicit_stats.filter("feature_index < 0").agg(F.max("n_listed")).first()[0]
        or 0
    )

    density = F.col("n_listed") / n_rows
    explicit_mean = F.col("listed_mean")
    implicit_zero = F.when(F.col("n_listed") < n_rows, 0.0)
    min_value = F.least("listed_min", implicit_zero)
    max_value = F.greatest("listed_max", implicit_zero)
    variance = density * (
        F.col("listed_variance") + (1 - density) * explicit_mean * explicit_mean
    )
    sum_of_squares = F.when(min_value < max_value, variance * n_rows).otherwise(0.0)
    return explicit_stats.filter("feature_index >= 0").select(
        "feature_index",
        "n_nonzero",
        (density * explicit_mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.lit(n_rows - 1))).alias("stddev"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def standardize(examples: DataFrame, key: str) -> DataFrame:
    """Divide each value by its feature's sample standard deviation and drop explicit zeros.

    Values are not centered, which preserves sparsity. Constant features are scaled to 0.
    """

    def scale(entry: Column) -> Column:
        return F.when(
            entry["stddev"] > 0, entry["feature_values"] / entry["stddev"]
        ).otherwise(0.0)

    stddev_df = profile_features(examples).select("feature_index", "stddev").fillna(0.0)
    entries = F.arrays_zip("feature_indices", "feature_values", "stddev")
    return (
        lookup_feature_values(examples, key, stddev_df, "stddev")
        .withColumn(
            "_nonzero", F.filter(entries, lambda entry: entry["feature_values"] != 0)
        )
        .withColumn("feature_indices", F.col("_nonzero.feature_indices"))
        .withColumn("feature_values", F.transform("_nonzero", scale))
        .drop("stddev", "_nonzero")
    )


class CompactedExamples(NamedTuple):
    """Examples with indices below ``width``, plus the ``feature_index`` to ``slot`` mapping."""

    examples: DataFrame
    width: int
    slots: DataFrame


def compact_feature_indices(
    examples: DataFrame, n_features: int, key: str
) -> CompactedExamples:
    """Remap feature indices to a contiguous range so large indices do not inflate the model.

    Low-dimensional examples are returned unchanged.
    """
    used_indices = examples.select(
        F.explode("feature_indices").alias("feature_index")
    ).distinct()
    if n_features <= _MAX_UNCOMPACTED_FEATURES:
        return CompactedExamples(
            examples,
            n_features,
            used_indices.withColumn("slot", F.col("feature_index")),
        )
    slots = with_row_index(used_indices, ["feature_index"], "slot")
    reindexed_df = lookup_feature_values(examples, key, slots, "slot").withColumn(
        "feature_indices", F.col("slot").cast("array<int>")
    )
    return CompactedExamples(
        materialize(reindexed_df.drop("slot"), "compacted"), slots.count(), slots
    )


def lookup_feature_values(
    examples: DataFrame, key: str, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``value_col`` as an array of each feature's value in ``lookup_df``, defaulting to 0."""
    size = lookup_df.agg(F.max("feature_index") + 1).first()[0] or 0
    if size <= MAX_INLINE_FEATURES:
        values_by_index = np.zeros(size)
        for index, value in lookup_df.select("feature_index", value_col).collect():
            values_by_index[index] = value
        lookup = array_literal(values_by_index)
        values = F.transform(
            "feature_indices", lambda i: F.coalesce(F.get(lookup, i), F.lit(0.0))
        )
        return examples.withColumn(value_col, values)

    entries = examples.select(key, F.explode("feature_indices").alias("feature_index"))
    ordered_values = F.sort_array(F.collect_list(F.struct("feature_index", value_col)))[
        value_col
    ]
    by_key = (
        lookup_join(entries, lookup_df, ["feature_index"], key, "left")
        .fillna(0, value_col)
        .groupBy(key)
    )
    joined_df = examples.join(by_key.agg(ordered_values.alias(value_col)), key, "left")
    return joined_df.withColumn(value_col, F.coalesce(value_col, F.array()))
