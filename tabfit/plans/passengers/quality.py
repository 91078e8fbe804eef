"""Passenger data quality reports: column profiles, missing values and dropped row counts."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.frames import drop_incomplete
from tabfit.operators.profiling import null_report, dropped_rows_report, text_profile
from tabfit.plans.catalog import PASSENGERS
from tabfit.plans.passengers.problems import SURVIVAL_PROBLEM


def passenger_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's name and data type, and whether it actually contains nulls."""
    return null_report(PASSENGERS.table(spark, data_dir))


def passenger_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the min and max value for each string column."""
    return text_profile(PASSENGERS.table(spark, data_dir), PASSENGERS.text_columns)


def passenger_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the rows where it is missing and where it is the only missing value."""
    return dropped_rows_report(
        PASSENGERS.table(spark, data_dir), PASSENGERS.value_columns
    )


def passenger_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers with no missing survival features or label; ``cabin`` may be null."""
    passengers = PASSENGERS.table(spark, data_dir)
    complete_df = drop_incomplete(
        passengers, [SURVIVAL_PROBLEM.label, *SURVIVAL_PROBLEM.features.names]
    )
    return complete_df.withColumnRenamed(SURVIVAL_PROBLEM.label, "label").drop(
        "full_name", "ticket"
    )
