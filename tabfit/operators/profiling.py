"""Column-level data profiling.

Each profile is a single aggregation: one scan regardless of the number of columns, with only
partial aggregates shuffled. All return one row per column, even for an empty DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabfit.functions.values import column, is_finite, quoted
from tabfit.operators.frames import is_present
from tabfit.tables.bounded import create_local_df


def describe_table(df: DataFrame) -> dict[str, DataFrame]:
    """Return all profiles that apply to the DataFrame's columns, keyed by profile name."""
    profiles = {
        "schema": null_report(df),
        "row_loss": dropped_rows_report(df, df.columns),
    }
    if numeric_cols := numeric_columns(df):
        profiles["numbers"] = numeric_profile(df, numeric_cols)
    if string_cols := [name for name, data_type in df.dtypes if data_type == "string"]:
        profiles["texts"] = text_profile(df, string_cols)
        profiles["categories"] = estimate_cardinality(df, string_cols)
    return profiles


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def numeric_profile(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of numeric columns.

    ``n`` counts non-null values and ``n_finite`` finite ones. The statistics cover only finite
    values, so a single NaN does not propagate to them. All numeric columns are profiled by default.
    """
    names = numeric_columns(df) if names is None else names
    return complete_profile(aggregate_numeric_stats(df, names), names)


def aggregate_numeric_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``numeric_profile`` statistics on a batch or stream. Empty input yields no rows.

    Grouping by column name needs only six aggregates. Six per column would be too wide for
    whole-stage code generation with a dozen or more columns.
    """
    value = F.col("value").cast("double")
    finite_value = F.when(is_finite(value), value)
    return (
        df.unpivot([], [quoted(name) for name in names], "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count(value).alias("n"),
            F.count(finite_value).alias("n_finite"),
            F.avg(finite_value).alias("mean"),
            F.stddev_samp(finite_value).alias("stddev"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def complete_profile(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Order the ``aggregate_numeric_stats`` output by ``names``, filling missing counts with 0."""
    columns_df = create_local_df(totals.sparkSession, zip(names), "column_name string")
    return columns_df.join(F.broadcast(totals), "column_name", "left").fillna(
        0, ["n", "n_finite"]
    )


def text_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Profile string columns: non-null and empty counts, and min and max in code point order."""

    def build_aggs(name: str) -> list[Column]:
        value = column(name)
        return [
            F.count(value).alias("n"),
            F.count_if(value == "").alias("n_empty"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_column(df, names, build_aggs)


def estimate_cardinality(
    df: DataFrame, names: Sequence[str], precision: int = 16
) -> DataFrame:
    """Count non-null values per column and estimate the distinct count with HyperLogLog.

    A sketch has ``2 ** precision`` registers; the default has a relative error of about 0.4%.
    """

    def build_aggs(name: str) -> list[Column]:
        value = column(name)
        # Hash the values first: the sketch ignores empty strings, which count as a category here.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision
        )
        return [
            F.count(value).alias("n"),
            F.hll_sketch_estimate(sketch).alias("n_categories"),
        ]

    return _aggregate_per_column(df, names, build_aggs)


def null_report(df: DataFrame) -> DataFrame:
    """Report each column's 1-based position, data type and whether it actually contains nulls."""

    def build_aggs(name: str) -> list[Column]:
        return [
            F.lit(df.columns.index(name) + 1).alias("column_no"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            (F.count(column(name)) < F.count("*")).alias("has_nulls"),
        ]

    return _aggregate_per_column(df, df.columns, build_aggs)


def dropped_rows_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Report how many rows would be dropped because of null or NaN values in each column.

    ``n_missing`` counts rows missing the column, and ``n_only_missing`` those missing only that
    column, which excluding it would recover. ``n_complete`` counts rows with no missing values.
    """
    is_missing = {name: ~is_present(df, [name]) for name in names}
    counted_df = df.withColumn(
        "_gaps", sum(flag.cast("int") for flag in is_missing.values())
    )
    n_missing_cols = F.col("_gaps")

    def build_aggs(name: str) -> list[Column]:
        return [
            F.count_if(is_missing[name]).alias("n_missing"),
            F.count_if(is_missing[name] & (n_missing_cols == 1)).alias(
                "n_only_missing"
            ),
            F.count_if(n_missing_cols == 0).alias("n_complete"),
        ]

    return _aggregate_per_column(counted_df, names, build_aggs)


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    summaries = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(name)) for name in names
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
