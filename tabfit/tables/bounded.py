"""Transfer small, model-sized results between Spark and Python. Not for full datasets."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all of ``df``, or raise if it has more than ``limit`` rows. Never truncates."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Convert local tuples to a DataFrame that Spark can read without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal. Sends the values in one JVM call; ``F.lit`` makes one each."""
    values_text = F.lit(" ".join(f"{value:d}" for value in values))
    return F.regexp_extract_all(values_text, F.lit(r"\S+"), 0).cast("array<bigint>")
