"""Tests for text parsing. All malformed numbers and lines are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.delimited import split_csv_line
from tabfit.functions.parsing import NON_FINITE_LITERALS, parse_as
from tabfit.functions.records import Record
from tabfit.tables.bounded import create_local_df
from tests import brute_force

EDGE_CASE_VALUES = [
    *(
        "",
        " ",
        "0",
        "-0",
        "+7",
        "007",
        " 7",
        "7 ",
        "7\n",
        "\t7",
        "--7",
        "1_000",
        "٣",
        "0x10",
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "0" * 40 + "1"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *(
        "1.",
        ".5",
        ".",
        "1.5.2",
        "1,5",
        "1e3",
        "1E-3",
        "1e",
        "e3",
        "1e400",
        "1e-400",
        "1d",
        "1f",
    ),
    *("NaN", "nan", "Inf", "-Inf", "Infinity", "9" * 400, "1\n1"),
    *("true", "FALSE", "tRuE", "t", "yes", " true", "falſe"),
]


def evaluate(spark: SparkSession, texts: list[str | None], expression: Column) -> list:
    df = create_local_df(spark, enumerate(texts), "no int, text string")
    return [value for _, value in sorted(df.select("no", expression).collect())]


@pytest.mark.parametrize("data_type", ["int", "bigint", "double", "boolean"])
def test_parse_as_matches_reference_parser(spark, data_type):
    expected = [brute_force.parse(text, data_type) for text in EDGE_CASE_VALUES]
    parsed = evaluate(
        spark, [*EDGE_CASE_VALUES, None], parse_as(F.col("text"), data_type)
    )
    assert parsed == [*expected, None]


def test_non_finite_literals_require_exact_match(spark):
    texts = ["NaN", "Inf", "-Inf", "nan", " Inf", "1e999"]
    nan, *rest = evaluate(
        spark, texts, parse_as(F.col("text"), "double", NON_FINITE_LITERALS)
    )
    assert math.isnan(nan) and rest == [math.inf, -math.inf, None, None, None]


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        parse_as(F.col("text"), "date")


def test_split_csv_line_handles_quoting(spark):
    cases = {
        "": [""],
        "a,,": ["a", "", ""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",""': ['say "hi"', ""],
        'a""b,5" disk': ['a""b', '5" disk'],
        ' "a,b"': [' "a', 'b"'],
        '"a\\",b': ["a\\", "b"],
        'x,"never, closed': ["x", "never, closed"],
        'x,"': ["x", ""],
    }
    assert evaluate(spark, list(cases), split_csv_line(F.col("text"))) == list(
        cases.values()
    )


@pytest.mark.parametrize("sep", [",", ";", "|", "\t"])
@settings(max_examples=5, deadline=None, database=None)
@given(lines=st.lists(st.text('a ",;|\t\\é', max_size=14), min_size=60, max_size=60))
def test_split_csv_line_matches_reference_parser(spark, sep, lines):
    expected = [brute_force.split_csv(line, sep) for line in lines]
    assert evaluate(spark, lines, split_csv_line(F.col("text"), sep)) == expected


def test_split_csv_line_preserves_large_quoted_field(spark):
    line = '1,"' + 'ab,""' * 200_000 + '",2'
    assert evaluate(spark, [line], split_csv_line(F.col("text"))) == [
        ["1", 'ab,"' * 200_000, "2"]
    ]


def test_record_reports_missing_and_invalid_fields(spark):
    types = {"n": "int", "word": "string", "x": "double"}
    errors = Record(F.split(F.col("text"), ";"), types, required=types).faults()
    assert evaluate(spark, ["1;a;2;extra", "1.5;;?", "1", None], errors) == [
        None,
        "missing fields: word; invalid fields: n,x",
        "missing fields: word,x",
        "missing fields: n,word,x",
    ]


@pytest.mark.parametrize("data_type", ["int", "bigint", "double", "boolean", "string"])
def test_record_validation_matches_reference_parser(spark, data_type):
    fields = F.array(F.lit("a"), F.col("text"))
    record = Record(fields, {"word": "string", "value": data_type})
    _, value = record.columns(valid=record.invalid() == "")
    parsed = [brute_force.parse(text, data_type) for text in EDGE_CASE_VALUES]
    assert evaluate(spark, EDGE_CASE_VALUES, value) == parsed
    invalid = [
        "value" if text and v is None else ""
        for text, v in zip(EDGE_CASE_VALUES, parsed)
    ]
    assert evaluate(spark, EDGE_CASE_VALUES, record.invalid()) == invalid
