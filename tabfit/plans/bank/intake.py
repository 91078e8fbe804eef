"""Ingestion of bank contact exports and streaming profiling of incoming contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.plans.bank.problem import FEATURES
from tabfit.plans.catalog import BANK_CONTACTS, EXPORT_LINES, filter_export_lines
from tabfit.sources.exports import load_export
from tabfit.streaming.monitoring import track_profile
from tabfit.streaming.runs import StreamRun
from tabfit.tables.workspace import new_run_path


def bank_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported contacts into a typed table and return it, quarantining malformed lines."""
    lines = filter_export_lines(EXPORT_LINES.table(spark, data_dir), BANK_CONTACTS)
    load_result = load_export(
        lines, BANK_CONTACTS.types, new_run_path(spark, "bank-export")
    )
    return load_result.accepted.select("line_id", *BANK_CONTACTS.types)


def bank_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all contacts and return the final running profile of the integer features."""
    int_cols = [name for name in FEATURES.numeric if BANK_CONTACTS.types[name] == "int"]
    run = StreamRun.fresh(spark, "bank-profile")
    profile = track_profile(BANK_CONTACTS.stream(spark, data_dir), int_cols, run)
    min_max_exprs = [F.col(name).cast("int") for name in ("min_value", "max_value")]
    return profile.select("column_name", "n", "mean", "stddev", *min_max_exprs)
