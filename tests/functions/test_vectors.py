import numpy as np
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tabfit.functions.vectors import (
    array_literal,
    matrix_product,
    sparse_dot,
    sparse_vector,
    weighted_sum,
)
from tabfit.tables.bounded import create_local_df

EXTREME_VALUES = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 0.0]


def test_array_literal_preserves_precision(spark):
    row = (
        spark.range(1).select(array_literal(EXTREME_VALUES), array_literal([])).first()
    )
    assert tuple(row) == (EXTREME_VALUES, [])


def test_sparse_vector_preserves_precision_and_allows_empty_input(spark):
    rows = [([0, 2, 4, 6, 999_999], EXTREME_VALUES), ([], [])]
    df = create_local_df(spark, rows, "i array<int>, v array<double>")
    vectors = df.select(sparse_vector(1_000_000, F.col("i"), F.col("v"))).collect()
    assert [vector for (vector,) in vectors] == [
        SparseVector(1_000_000, *row) for row in rows
    ]


def test_weighted_sum_supports_special_column_names_and_booleans(spark):
    df = create_local_df(spark, [(3, True), (None, False)], "`a.b c` int, flag boolean")
    sums = df.select(weighted_sum({"a.b c": -1 / 3, "flag": 1e-3})).collect()
    assert [total for (total,) in sums] == [-0.999, None]


def test_matrix_product_propagates_null_arrays(spark):
    df = create_local_df(
        spark, [(None,), ([1, 2],), (None,), ([0, -1],)], "v array<float>"
    )
    product = matrix_product(
        F.col("v"), np.array([[1.0, 0.0, 10.0], [0.0, 1.0, 100.0]])
    )
    for input_df in (df, df.coalesce(1)):
        products = [value for (value,) in input_df.select(product).collect()]
        assert products == [None, [1, 2, 210], None, [0, -1, -100]]


def test_sparse_dot(spark):
    df = create_local_df(
        spark, [([0, 2], [3.0, 5.0]), ([], [])], "i array<int>, v array<double>"
    )
    products = df.select(sparse_dot(F.col("i"), F.col("v"), [1, 10, 100])).collect()
    assert [product for (product,) in products] == [503.0, 0.0]
