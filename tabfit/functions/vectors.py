"""Expressions that build and multiply arrays and Spark ML vectors."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfit.functions.values import quoted


def array_literal(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` that is a single query plan node regardless of length."""
    serialized = " ".join(repr(float(value)) for value in values)
    return F.array_remove(F.split(F.lit(serialized), " "), "").cast("array<double>")


def numeric_array(names: Iterable[str]) -> Column:
    """Combine numeric or boolean columns into an ``array<double>``."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in names)
    return F.expr(f"array({elements_sql})").cast("array<double>")


def weighted_array(weights: Mapping[str, float]) -> Column:
    """Build an array of numeric or boolean columns, each multiplied by its weight."""
    return F.expr(f"array({', '.join(_weighted_terms(weights))})")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Compute the weighted sum of numeric or boolean columns."""
    return F.expr(" + ".join(["0d", *_weighted_terms(weights)]))


def matrix_product(values: Column, matrix: np.ndarray) -> Column:
    """Multiply a numeric array by a constant matrix, returning null for a null array.

    Uses NumPy in a vectorized Arrow UDF because the equivalent SQL expression would be too large
    for the JVM to compile.
    """
    input_dim, output_dim = matrix.shape

    @F.arrow_udf("array<double>")
    def multiply(arrays: pa.Array) -> pa.Array:
        products = (
            arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, input_dim)
            @ matrix
        )
        end_offsets = output_dim * np.cumsum(arrays.is_valid())
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, products.ravel(), mask=arrays.is_null()
        )

    return multiply(values)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector from ascending zero-based indices and their values.

    Spark has no built-in function for this. A JSON round trip stays inside the JVM, preserves
    precision and never densifies the vector.
    """
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    as_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]


def sparse_dot(indices: Column, values: Column, weights: Iterable[float]) -> Column:
    """Compute the dot product of a sparse row and constant weights."""
    weight_array = array_literal(weights)
    terms = F.zip_with(
        indices, values, lambda index, value: weight_array[index] * value
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _weighted_terms(weights: Mapping[str, float]) -> list[str]:
    return [
        f"double({quoted(name)}) * double('{weight}')"
        for name, weight in weights.items()
    ]
