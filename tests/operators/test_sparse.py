import math

import pytest

from tabfit.operators.sparse import (
    compact_feature_indices,
    count_features,
    profile_features,
    standardize,
)
from tabfit.tables.bounded import create_local_df
from tests.support import assert_same_rows

SCHEMA = "id int, feature_indices array<int>, feature_values array<double>"

# The first index uses an array literal lookup; the second is too large and falls back to a join.
parametrize_high_indices = pytest.mark.parametrize("high", [600, 2**31 - 2])


def examples(spark, high: int):
    rows = [
        (1, [0, 2, high], [0.1, 0.0, -3.0]),
        (2, [0], [0.1]),
        (3, [0, high], [0.1, 3.0]),
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_profile_includes_implicit_zeros(spark):
    df = create_local_df(
        spark, [(1, [4], [6.0]), (2, [], []), (3, [4, 5], [3.0, 0.0])], SCHEMA
    )
    expected = [(4, 2, 3.0, 3.0, 0.0, 6.0), (5, 0, 0.0, 0.0, 0.0, 0.0)]
    assert_same_rows(profile_features(df), expected)


def test_single_row_has_null_stddev_and_empty_input_has_no_features(spark):
    single_row_df = create_local_df(spark, [(1, [4], [6.0])], SCHEMA)
    assert_same_rows(profile_features(single_row_df), [(4, 1, 6.0, None, 6.0, 6.0)])
    assert_same_rows(standardize(single_row_df, "id"), [(1, [4], [0.0])])
    assert (
        profile_features(single_row_df.limit(0)).count()
        == count_features(single_row_df.limit(0))
        == 0
    )


@parametrize_high_indices
def test_scaling_drops_explicit_zeros_and_sets_constant_features_to_zero(spark, high):
    expected = [
        (1, [0, high], [0.0, -1.0]),
        (2, [0], [0.0]),
        (3, [0, high], [0.0, 1.0]),
    ]
    assert_same_rows(standardize(examples(spark, high), "id"), expected)


@parametrize_high_indices
def test_scaling_preserves_empty_vectors(spark, high):
    df = create_local_df(spark, [(1, [high], [2.0]), (2, [], [])], SCHEMA)
    assert_same_rows(standardize(df, "id"), [(1, [high], [math.sqrt(2)]), (2, [], [])])


@parametrize_high_indices
def test_compacted_feature_indices_are_contiguous(spark, high):
    compacted = compact_feature_indices(examples(spark, high), high + 1, "id")
    assert compacted.width == 3
    assert_same_rows(compacted.slots, [(0, 0), (2, 1), (high, 2)])
    indices_df = compacted.examples.select("id", "feature_indices")
    assert_same_rows(indices_df, [(1, [0, 1, 2]), (2, [0]), (3, [0, 2])])
