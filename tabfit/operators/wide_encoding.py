"""Sparse one-hot encoding for columns whose cardinality grows with the data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import column
from tabfit.functions.vectors import numeric_array
from tabfit.operators.categories import count_categories
from tabfit.operators.encoding import FeatureColumns
from tabfit.tables.bounded import create_local_df
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index


class OneHotExamples(NamedTuple):
    """Sparse examples with indices below ``width``, plus the ``slot`` to ``term`` mapping."""

    examples: DataFrame
    width: int
    terms: DataFrame


def one_hot_encode_sparse(
    df: DataFrame, train_df: DataFrame, features: FeatureColumns, key: str
) -> OneHotExamples:
    """One-hot encode ``df``, dropping rows with categories not seen in ``train_df``.

    Numeric features come first, and each column's least frequent category is encoded as all zeros.
    Unlike ``Encoder``, this keeps categories in a DataFrame, so cardinality is unlimited.
    """
    features.check(df)
    n_numeric = len(features.numeric)
    sort_keys = ["feature", F.desc("n"), "category"]
    slots = with_row_index(
        count_categories(train_df, features.categorical), sort_keys, "slot"
    )
    slots = slots.withColumn("slot", (F.col("slot") + n_numeric).cast("int"))
    reference_slots = [
        slot for _, slot in slots.groupBy("feature").agg(F.max("slot")).collect()
    ]
    is_encoded = ~F.col("slot").isin(reference_slots)

    slot_cols = [f"_slot_{i}" for i in range(len(features.categorical))]
    for feature_col, slot_col in zip(features.categorical, slot_cols):
        lookup_df = slots.filter(F.col("feature") == feature_col).select(
            F.col("category").alias("_category"),
            F.when(is_encoded, F.col("slot")).alias(slot_col),
        )
        keyed_df = df.withColumn("_category", column(feature_col).cast("string"))
        df = lookup_join(keyed_df, lookup_df, ["_category"], key).drop("_category")
    active_indices = F.sort_array(F.array_compact(F.array(*slot_cols)))
    ones = F.array_repeat(F.lit(1.0), F.size(active_indices))
    vector_exprs = {
        "feature_indices": F.concat(F.lit(list(range(n_numeric))), active_indices),
        "feature_values": F.concat(numeric_array(features.numeric), ones),
    }
    numeric_terms = create_local_df(
        df.sparkSession, enumerate(features.numeric), "slot int, term string"
    )
    categorical_terms = slots.filter(is_encoded).select(
        "slot", F.concat_ws("=", "feature", "category")
    )
    width = max(reference_slots, default=n_numeric)
    return OneHotExamples(
        df.withColumns(vector_exprs).drop(*slot_cols),
        width,
        numeric_terms.union(categorical_terms),
    )
