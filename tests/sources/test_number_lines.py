"""The malformed lines in these tests are synthetic."""

import pytest

from tabfit.sources.numbered_rows import parse_numbered_rows
from tabfit.sources.sparse import parse_sparse_lines
from tabfit.tables.bounded import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, make_lines_df

MALFORMED_SPARSE = {
    "NaN 1:1": "the label is not a decimal",
    "1:1 2:2": "the label is not a decimal",
    "1\t1:1": "the label is not a decimal",
    "1 1:": "a token is not index:value",
    "1 1:2:3": "a token is not index:value",
    "1 1.0:2": "a token is not index:value",
    "1 1:2 # note": "a token is not index:value",
    "1 0:1": "an index is out of range",
    "1 -2147483648:1": "an index is out of range",
    "1 1:1 2147483648:1": "an index is out of range",
    "1 2:1 1:1": "the indices do not ascend",
    "1 1:1 01:1": "the indices do not ascend",
    "1 1:-1e999 2:1": "a value overflows",
}


def test_numbered_rows_are_validated_individually(spark):
    cases = {
        "0, 1.5 ,2e1": (0, [1.5, 20.0], None),
        "a,b": (None, None, "wrong_width"),
        "1,2,3,": (None, None, "wrong_width"),
        "1,2,": (None, None, "bad_value"),
        " 1,2,3": (None, None, "bad_value"),
        "1.0,2,3": (None, None, "bad_value"),
        "3000000000,2,3": (None, None, "bad_value"),
        "1,NaN,3": (None, None, "bad_value"),
        "1,2,1e999": (None, None, "bad_value"),
    }
    parsed = parse_numbered_rows(make_lines_df(spark, ["a,b", *cases]), 2)
    rows = (
        parsed.lines.orderBy("line_id")
        .select("row_no", "measurements", "reason")
        .collect()
    )
    assert [tuple(row) for row in rows] == list(cases.values())


def test_strict_parsing_fails_even_if_only_accepted_rows_are_read(spark):
    parsed = parse_numbered_rows(make_lines_df(spark, ["a", "0,1", "1,?"]), 1)
    with pytest.raises(Exception, match="Bad line.*bad_value"):
        parsed.strict().accepted.count()


def test_sparse_parser_keeps_explicit_zeros_and_skips_comments(spark):
    raw_lines = [
        "  +1e1  +1:0 2147483647:-.5 ",
        "2",
        "",
        "   ",
        " # note 1:2",
        *MALFORMED_SPARSE,
    ]
    lines_df = create_local_df(
        spark, enumerate(raw_lines), "line_id long, raw_line string"
    )
    parsed = parse_sparse_lines(lines_df)
    assert_same_rows(
        parsed.accepted, [(0, 10.0, [0, 2**31 - 2], [0.0, -0.5]), (1, 2.0, [], [])]
    )
    assert_same_rows(
        parsed.quarantined.select("raw_line", "reason"), MALFORMED_SPARSE.items()
    )
    assert not any(map(brute_force.parse_sparse, MALFORMED_SPARSE))
