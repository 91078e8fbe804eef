"""Helpers for selecting model columns, filtering rows and inspecting DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabfit.functions.values import column, quoted
from tabfit.tables.bounded import create_local_df


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"Missing columns: {', '.join(missing)}. Found: {', '.join(available)}"
        )


def is_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate that no named column is null or NaN. Empty strings and infinities pass."""
    return _all_non_null(df, names, "NOT isnan({0})")


def is_usable(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate for valid model input: no named column is null, NaN or infinite."""
    return _all_non_null(df, names, "{0} > double('-inf') AND {0} < double('inf')")


def drop_incomplete(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of the named columns (all columns by default).

    This keeps the same rows as ``dropna``, but uses a filter that supports predicate pushdown.
    """
    names = df.columns if names is None else names
    require_columns(df.columns, names)
    return df.filter(is_present(df, names))


def select_model_columns(
    df: DataFrame, label_col: str, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, label (cast to double as ``label``) and features from complete rows."""
    return drop_incomplete(df, [label_col, *features]).select(
        *map(quoted, keys),
        column(label_col).cast("double").alias("label"),
        *map(quoted, features),
    )


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based row number in the leading column ``rank_col``.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, type and nullability without reading data."""
    return create_local_df(
        df.sparkSession,
        (
            (field.name, position, field.dataType.simpleString(), field.nullable)
            for position, field in enumerate(df.schema, start=1)
        ),
        "column_name string, column_no int, data_type string, nullable boolean",
    )


def _all_non_null(df: DataFrame, names: Iterable[str], float_condition: str) -> Column:
    """Build a non-null predicate, plus a SQL condition on each floating-point column ``{0}``."""
    conditions = ["true"]
    for name in names:
        conditions.append(f"{quoted(name)} IS NOT NULL")
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            conditions.append(float_condition.format(quoted(name)))
    return F.expr(" AND ".join(conditions))
