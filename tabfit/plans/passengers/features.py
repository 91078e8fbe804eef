"""Categorical encoding of low- and high-cardinality passenger columns."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.categories import with_category_index
from tabfit.operators.encoding import Encoder, FeatureColumns
from tabfit.operators.frames import drop_incomplete
from tabfit.operators.splits import part, with_hash_split
from tabfit.plans.catalog import PASSENGERS


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode ``sex`` and ``embarked``; each array omits the rarest category."""
    categorical_cols = ("sex", "embarked")
    passengers = drop_incomplete(PASSENGERS.table(spark, data_dir), categorical_cols)
    encoder = Encoder.fit(passengers, FeatureColumns(categorical=categorical_cols))
    return encoder.transform(passengers).select(
        "passenger_id",
        *[encoder.index(name).alias(f"{name}_index") for name in categorical_cols],
        *[
            vector_to_array(encoder.one_hot(name)).alias(f"{name}_vec")
            for name in categorical_cols
        ],
    )


def passenger_ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index tickets by training set frequency; null and unseen values share one extra index."""
    passengers = with_hash_split(PASSENGERS.table(spark, data_dir), ["passenger_id"])
    indexed = with_category_index(
        passengers, part(passengers, "train"), "ticket", "passenger_id"
    )
    return indexed.select("passenger_id", "split", "ticket_index")
