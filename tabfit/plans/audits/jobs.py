"""Audit jobs for schema inference, shifted-column detection and cardinality estimation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.profiling import estimate_cardinality
from tabfit.plans.catalog import (
    BANK_CONTACTS,
    CELL_LINES,
    EXPORT_LINES,
    FINDOC_LINES,
    PASSENGERS,
)
from tabfit.sources.exports import audit_field_counts, infer_types
from tabfit.sources.lines import LINE_TYPES


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each exported dataset."""
    return infer_types(EXPORT_LINES.table(spark, data_dir), group="dataset")


def file_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines whose field count differs from the header's, per source and CSV file."""
    lines_by_source = {
        source.name: source.table(spark, data_dir).select(*LINE_TYPES)
        for source in (CELL_LINES, FINDOC_LINES, EXPORT_LINES)
    }
    return audit_field_counts(
        _union_with_source(lines_by_source), file_key=["source", "file_id"]
    )


def category_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to check whether one-hot encoding is practical."""
    return _union_with_source(
        {
            source.name: estimate_cardinality(
                source.table(spark, data_dir), source.text_columns
            )
            for source in (BANK_CONTACTS, PASSENGERS)
        }
    )


def _union_with_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*")
        for name, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)
