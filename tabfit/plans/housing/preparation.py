"""Profiling, train/test splitting and feature scaling for census tracts."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.profiling import numeric_profile
from tabfit.operators.scaling import ColumnScaler
from tabfit.operators.splits import with_random_split
from tabfit.plans.catalog import HOUSING_TRACTS
from tabfit.plans.housing.problem import FEATURES, HOME_VALUE_PROBLEM


def housing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev and range of each feature and the label over all rows."""
    return numeric_profile(
        HOUSING_TRACTS.table(spark, data_dir), HOUSING_TRACTS.value_columns
    )


def housing_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tract to train or test using a seeded random 70/30 split."""
    return with_random_split(HOUSING_TRACTS.table(spark, data_dir).select("tract_id"))


def housing_holdout_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each test set feature by its standard deviation in the training set."""
    train, test = HOME_VALUE_PROBLEM.train_test(HOUSING_TRACTS.table(spark, data_dir))
    scaler = ColumnScaler.fit(train, FEATURES.numeric)
    return test.select("tract_id", "label", scaler.scaled().alias("features"))
