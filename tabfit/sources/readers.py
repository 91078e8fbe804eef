"""Wrappers for Spark's built-in file readers, configured to detect malformed input."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabfit.functions.values import quoted

# Quotes are escaped by doubling. Column pruning is disabled so that a row with the wrong field
# count is detected even if the query reads a single column.
CSV_OPTIONS = {"header": True, "escape": '"', "columnPruning": False}


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Return the column names from one file's header. Unnamed columns become ``_c<position>``."""
    return spark.read.options(**CSV_OPTIONS).csv(path, sep=sep).columns


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    infer_types: bool = False,
    sep: str = ",",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV files with a header.

    ``types`` apply by position and may name columns that the header omits. Without them, names come
    from the header and columns are strings unless ``infer_types`` is set, which adds an extra pass.

    To prevent silent column misalignment, a malformed row fails the query by default. So does a
    file whose header differs from the others, provided that the header names all the columns.
    """
    header = read_csv_header(spark, path, sep)
    all_named = all(name != f"_c{position}" for position, name in enumerate(header))
    validate_headers = all_named and (types is None or list(types) == header)
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=not validate_headers)
    schema = build_schema(types) if types else None
    return reader.csv(path, schema=schema, sep=sep, inferSchema=infer_types, mode=mode)


def read_libsvm(
    spark: SparkSession, path: str, n_features: int | None = None
) -> DataFrame:
    """Read well-formed LIBSVM files into ``label`` and a sparse ``features`` vector.

    Explicit zeros are dropped, and passing ``n_features`` avoids an extra pass. Any malformed line
    fails the read; use ``sources.sparse`` to quarantine such lines instead.
    """
    reader = spark.read.format("libsvm")
    return (reader.option("numFeatures", n_features) if n_features else reader).load(
        path
    )


def build_schema(types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to SQL types."""
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())
    )


def snake_case(name: str) -> str:
    """Trim and lowercase a header name, replacing whitespace and punctuation with underscores."""
    return re.sub(r"\W+", "_", name.strip()).lower()
