import math

import pytest

from tabfit.operators.frames import (
    drop_incomplete,
    top_n_rows,
    is_usable,
    select_model_columns,
)
from tabfit.operators.profiling import (
    estimate_cardinality,
    numeric_profile,
    dropped_rows_report,
    text_profile,
)
from tabfit.tables.bounded import create_local_df
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def gappy(spark):
    rows = [
        (1, 1.0, ""),
        (2, math.nan, "NaN"),
        (3, math.inf, "😀"),
        (4, None, None),
        (5, 3.0, "ﬁ"),
    ]
    return create_local_df(spark, rows, "id int, `size.cm` double, note string")


def test_drop_incomplete_drops_null_and_nan_but_keeps_infinity_and_empty_strings(gappy):
    assert_same_rows(drop_incomplete(gappy).select("id"), [(1,), (3,), (5,)])
    assert drop_incomplete(gappy, ["note"]).count() == 4


def test_is_usable_rejects_missing_and_infinite_values(gappy):
    assert_same_rows(
        gappy.filter(is_usable(gappy, gappy.columns)).select("id"), [(1,), (5,)]
    )


def test_select_model_columns_reports_all_missing_columns(gappy):
    with pytest.raises(ValueError, match="Missing columns: y, weight"):
        select_model_columns(gappy, "y", ["note", "weight"])


def test_top_n_rows_avoids_global_sort(spark):
    top_df = top_n_rows(
        spark.range(1000).selectExpr("-id AS value"), 2, ["value"], "no"
    )
    assert_same_rows(top_df, [(1, -999), (2, -998)])
    assert "TakeOrderedAndProject" in physical_plan(top_df)


def test_numeric_profile_summarizes_finite_values(gappy):
    expected = [
        ("id", 5, 5, 3.0, math.sqrt(2.5), 1, 5),
        ("size.cm", 4, 2, 2.0, math.sqrt(2), 1, 3),
    ]
    assert_same_rows(numeric_profile(gappy), expected)


def test_profiles_return_null_statistics_for_insufficient_rows(gappy):
    assert_same_rows(
        numeric_profile(gappy.filter("id = 1"), ["id"]), [("id", 1, 1, 1, None, 1, 1)]
    )
    assert_same_rows(
        numeric_profile(gappy.limit(0), ["id"]), [("id", 0, 0, *[None] * 4)]
    )
    assert_same_rows(
        text_profile(gappy.limit(0), ["note"]), [("note", 0, 0, None, None)]
    )
    assert_same_rows(estimate_cardinality(gappy.limit(0), ["note"]), [("note", 0, 0)])


def test_profiles_order_by_code_point_and_count_empty_strings(gappy):
    assert_same_rows(text_profile(gappy, ["note"]), [("note", 4, 1, "", "😀")])
    assert_same_rows(estimate_cardinality(gappy, ["note"]), [("note", 4, 4)])


def test_dropped_rows_report_counts_total_and_exclusive_drops_per_column(gappy):
    report_df = dropped_rows_report(gappy, ["size.cm", "note"])
    assert_same_rows(report_df, [("size.cm", 2, 1, 3), ("note", 1, 0, 3)])
