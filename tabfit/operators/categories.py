"""Count and index the categories of string columns.

Categories are matched exactly: case, whitespace and Unicode form matter, and the empty string is a
valid category. They are ordered by descending frequency, with ties in ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import column
from tabfit.tables.bounded import collect_bounded, create_local_df
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index

# A model stores one weight per one-hot category, so cardinality must be bounded.
MAX_ONE_HOT_CATEGORIES = 100_000


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each non-null value in one pass, returning ``feature``, ``category`` and ``n``."""
    return (
        _unpivot_features(df, features)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"))
    )


def learn_categories(
    df: DataFrame, features: Sequence[str], limit: int = MAX_ONE_HOT_CATEGORIES
) -> dict[str, dict[str, int]]:
    """Collect each feature's category counts, most frequent first, for one-hot encoding."""
    counts_by_feature = {feature: {} for feature in features}
    if features:
        description = (
            "categories to one-hot encode; use with_category_index for such columns"
        )
        counts = collect_bounded(count_categories(df, features), limit, description)
        for feature, category, n in sorted(
            counts, key=lambda row: (-row.n, row.category)
        ):
            counts_by_feature[feature][category] = n
    return counts_by_feature


def category_index(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the output of ``count_categories`` with a 0-based ``category_index`` per feature.

    The index stays distributed, so it supports any number of categories.
    """
    order_by = ["feature", F.desc("n"), "category"]
    indexed_df = with_row_index(count_categories(df, features), order_by, "position")
    if len(features) == 1:
        return indexed_df.withColumnRenamed("position", "category_index")
    offsets_df = indexed_df.groupBy("feature").agg(F.min("position").alias("start"))
    return indexed_df.join(F.broadcast(offsets_df), "feature").select(
        "feature",
        "category",
        "n",
        (F.col("position") - F.col("start")).alias("category_index"),
    )


def with_category_index(
    df: DataFrame, train_df: DataFrame, feature: str, row_id: str, unseen: str = "keep"
) -> DataFrame:
    """Add ``<feature>_index``, the index of each row's category in ``train_df``.

    This is a ``StringIndexer`` for columns whose cardinality grows with the data. ``unseen`` sets
    how nulls and values absent from ``train_df`` are handled: ``"keep"`` assigns an extra index
    equal to the number of categories, ``"skip"`` drops the row, and ``"error"`` fails the query.
    """
    if unseen not in ("keep", "skip", "error"):
        raise ValueError(f"unseen must be 'keep', 'skip' or 'error', not {unseen!r}")
    output_col = f"{feature}_index"
    lookup_df = category_index(train_df, [feature]).select(
        F.col("category").alias("_category"), F.col("category_index").alias(output_col)
    )
    keyed_df = df.withColumn("_category", column(feature).cast("string"))
    if unseen == "skip":
        return lookup_join(keyed_df, lookup_df, ["_category"], row_id).drop("_category")

    message = F.concat_ws(
        ": ", F.lit(f"Null or unseen category of {feature}"), "_category"
    )
    fallback = F.lit(lookup_df.count()) if unseen == "keep" else F.raise_error(message)
    indexed_df = lookup_join(keyed_df, lookup_df, ["_category"], row_id, "left")
    return indexed_df.withColumn(
        output_col, F.coalesce(column(output_col), fallback)
    ).drop("_category")


def report_unseen_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each feature's categories between the ``train`` and ``test`` splits.

    For each feature, count the training categories, those that occur only once in training, those
    that occur only in the test split, and the test rows with such an unseen category.
    """
    counts_df = (
        _unpivot_features(df, features, "split")
        .groupBy("feature", "category")
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(split)
                for split in ("train", "test")
            ]
        )
        .drop("category")
    )
    zero_counts_df = create_local_df(
        df.sparkSession, ((name, 0, 0) for name in features), counts_df.schema
    )
    n_train, n_test = F.col("train"), F.col("test")
    return (
        counts_df.union(zero_counts_df)
        .groupBy("feature")
        .agg(
            F.count_if(n_train > 0).alias("n_train_categories"),
            F.count_if(n_train == 1).alias("n_single_categories"),
            F.count_if((n_train == 0) & (n_test > 0)).alias("n_unseen_categories"),
            F.sum(F.when(n_train == 0, n_test).otherwise(0)).alias("n_unseen_rows"),
        )
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    string_cols = [column(name).cast("string").alias(name) for name in features]
    return df.unpivot(list(id_cols), string_cols, "feature", "category").filter(
        "category IS NOT NULL"
    )
