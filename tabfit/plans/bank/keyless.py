"""Training without a key column, where duplicate rows represent distinct contacts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.classification import probability_of
from tabfit.models.logistic import fit_logistic
from tabfit.models.problem import Problem
from tabfit.plans.bank.problem import SHORT_FEATURES, SUBSCRIPTION_PROBLEM
from tabfit.plans.catalog import BANK_CONTACTS
from tabfit.plans.holdout import classify_holdout
from tabfit.plans.results import JobResult

KEYLESS_SUBSCRIPTION_PROBLEM = replace(
    SUBSCRIPTION_PROBLEM, key=None, features=SHORT_FEATURES
)


def evaluate_with_random_split(
    contacts: DataFrame, problem: Problem = KEYLESS_SUBSCRIPTION_PROBLEM
) -> JobResult:
    """Train and evaluate a logistic regression model on a single row-level random split.

    The ``combinations`` table has one row per distinct combination of features and label, with its
    train and test row counts, its predicted probability and the overall holdout accuracy.
    """
    feature_cols = [*problem.features.numeric, *problem.features.categorical]
    contacts = contacts.select(*feature_cols, problem.label)
    split_df = problem.split(contacts)
    result = classify_holdout(contacts, problem, fit_logistic, split_df)
    count_exprs = [
        F.count_if(F.col("split") == split).alias(f"n_{split}")
        for split in ("train", "test")
    ]
    counts = split_df.groupBy(*feature_cols, "label").agg(
        F.count("*").alias("n"), *count_exprs
    )
    accuracy = F.lit(result.tables["confusion"].first().accuracy).cast("double")
    combinations = result.model.score(counts).select(
        *counts.columns,
        probability_of(1).alias("probability"),
        accuracy.alias("accuracy"),
    )
    return result.with_tables(combinations=combinations)


def bank_keyless_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyless split counts and predicted probabilities per feature and label combination."""
    return evaluate_with_random_split(BANK_CONTACTS.table(spark, data_dir)).tables[
        "combinations"
    ]
