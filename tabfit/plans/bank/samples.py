"""Training data preparation: null filtering, deterministic splitting and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.frames import select_model_columns
from tabfit.operators.sampling import (
    downsample_to_minority,
    stratified_sample,
    with_shuffle_no,
)
from tabfit.operators.splits import with_hash_split
from tabfit.plans.bank.problem import FEATURE_COLUMNS, SUBSCRIPTION_PROBLEM
from tabfit.plans.catalog import BANK_CONTACTS


def sample_balanced(
    contacts: DataFrame, n_train: int = 1000, n_test: int = 2000
) -> DataFrame:
    """Sample an equal number of contacts per ``label`` within each ``split``."""
    sample_size = F.when(F.col("split") == "train", n_train).otherwise(n_test)
    return stratified_sample(contacts, ["split", "label"], sample_size)


def bank_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each contact's label and 16 features, dropping rows where any of them is null."""
    contacts = BANK_CONTACTS.table(spark, data_dir)
    return select_model_columns(contacts, "y", FEATURE_COLUMNS, keys=["contact_id"])


def bank_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's hash bucket and deterministic 70/30 train/test assignment."""
    split_df = with_hash_split(BANK_CONTACTS.table(spark, data_dir), ["contact_id"])
    return split_df.select("contact_id", "bucket", "split")


def bank_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1000 training and 2000 test contacts per class, shuffled within each split."""
    split_df = SUBSCRIPTION_PROBLEM.split(BANK_CONTACTS.table(spark, data_dir))
    sample_df = sample_balanced(split_df.select("split", "label", "contact_id"))
    shuffled_df = with_shuffle_no(
        sample_df, strata=["split", "label"], within=["split"]
    )
    return shuffled_df.select("split", "label", "draw_no", "contact_id", "shuffle_no")


def bank_balanced_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all minority-class contacts and downsample the majority class to about the same size."""
    contacts = SUBSCRIPTION_PROBLEM.rows(BANK_CONTACTS.table(spark, data_dir)).select(
        "contact_id", "label"
    )
    return downsample_to_minority(contacts, "label", SUBSCRIPTION_PROBLEM.classes)
