"""Feature encoding for bank contacts. Categories are always learned from the training set only."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.categories import category_index, report_unseen_categories
from tabfit.operators.encoding import Encoder
from tabfit.operators.splits import part
from tabfit.plans.bank.problem import FEATURES, SUBSCRIPTION_PROBLEM
from tabfit.plans.catalog import BANK_CONTACTS


def bank_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the six categorical features and index them by descending frequency."""
    train_df = SUBSCRIPTION_PROBLEM.train(BANK_CONTACTS.table(spark, data_dir))
    index_df = category_index(train_df, FEATURES.categorical)
    return index_df.withColumn("category_index", F.col("category_index").cast("int"))


def bank_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unseen categories and the test rows they make unscorable, per categorical feature."""
    split_df = SUBSCRIPTION_PROBLEM.split(BANK_CONTACTS.table(spark, data_dir))
    return report_unseen_categories(split_df, FEATURES.categorical)


def bank_feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vector slot to its feature and, if applicable, its category."""
    train_df = SUBSCRIPTION_PROBLEM.train(BANK_CONTACTS.table(spark, data_dir))
    return Encoder.fit(train_df, FEATURES).layout(spark)


def bank_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feature vectors for contacts with no missing values or unseen categories."""
    split_df = SUBSCRIPTION_PROBLEM.split(BANK_CONTACTS.table(spark, data_dir))
    encoder = Encoder.fit(part(split_df, "train"), FEATURES)
    encoded_df = encoder.transform(split_df).filter(encoder.unseen() == "")
    features = vector_to_array("features").alias("features")
    return encoded_df.select("contact_id", "split", "label", features)
