"""The malformed files in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from tabfit.sources.exports import (
    audit_field_counts,
    infer_types,
    load_export,
    parse_export,
)
from tabfit.sources.quarantine import Screened
from tabfit.tables.versions import VersionedTable
from tests.support import assert_same_rows, make_lines_df, physical_plan

TYPES = {"n": "int", "note": "string", "flag": "boolean"}
CLEAN_LINES = ["n,note,flag", '1," a, b ",TRUE', ',"",', ',"",']
DIRTY_LINES = ["n;note;flag", "2;x,y;false", "", "2.5;x;maybe", "3;x", "4;x;true;"]


def test_every_data_line_is_either_loaded_or_quarantined(spark, folder):
    loaded = load_export(make_lines_df(spark, CLEAN_LINES, DIRTY_LINES), TYPES, folder)
    assert_same_rows(
        loaded.accepted.select(*TYPES),
        [
            (1, " a, b ", True),
            (None, None, None),
            (None, None, None),
            (2, "x,y", False),
        ],
    )
    assert_same_rows(
        loaded.quarantined.drop("line_id"),
        [
            (2, 4, "invalid fields: n,flag", "2.5;x;maybe"),
            (2, 5, "expected 3 fields, found 2", "3;x"),
            (2, 6, "expected 3 fields, found 4", "4;x;true;"),
        ],
    )


def test_reload_does_not_duplicate_rows(spark, folder):
    for _ in range(2):
        load_export(make_lines_df(spark, CLEAN_LINES), TYPES, folder)
    assert Screened(VersionedTable(spark, folder).latest()).accepted.count() == 3


def test_strict_load_reports_invalid_line_and_leaves_table_unchanged(spark, folder):
    load_export(make_lines_df(spark, CLEAN_LINES), TYPES, folder, strict=True)
    with pytest.raises(
        Exception, match='Bad line: .*"line_no":4.*invalid fields: n,flag'
    ):
        load_export(make_lines_df(spark, DIRTY_LINES[:4]), TYPES, folder, strict=True)
    assert VersionedTable(spark, folder).latest().count() == 3


def test_files_without_a_header_are_ignored(spark, folder):
    headerless_df = make_lines_df(spark, CLEAN_LINES).filter("line_no > 1")
    assert load_export(headerless_df, TYPES, folder).lines.count() == 0


def test_filtering_on_outcome_does_not_reparse_lines(spark):
    parsed = parse_export(make_lines_df(spark, CLEAN_LINES).repartition(2), TYPES)
    unfiltered_split_count = physical_plan(parsed.lines).count("regexp_extract_all")
    assert (
        physical_plan(parsed.accepted).count("regexp_extract_all")
        == unfiltered_split_count
    )


def test_file_is_flagged_as_shifted_when_most_lines_have_one_extra_field(spark):
    lines_df = make_lines_df(
        spark,
        ["a,b", "0,1,2", "1,1,2", "1"],
        ["a;b", '"1;2";3', "1;2;", " "],
        ["a,b", "1,2,3,4"],
        ["a,b,c"],
    )
    assert_same_rows(
        audit_field_counts(lines_df),
        [
            (1, ",", 2, 3, 1, 2, True),
            (2, ";", 2, 2, 0, 1, False),
            (3, ",", 2, 1, 0, 1, False),
            (4, ",", 3, 0, 0, 0, False),
        ],
    )


def test_single_incompatible_value_in_any_file_widens_inferred_type(spark):
    lines_df = make_lines_df(
        spark,
        [
            "small,big,real,flag,mixed,blank",
            "1,1,1,true,1,",
            "2,,NaN,,true,",
            "junk,too,short",
        ],
        ["real;big;flag", " 3;3000000000;False"],
        ["unused"],
    )
    assert_same_rows(
        infer_types(lines_df.withColumn("source", F.lit("s")), "source").drop("source"),
        [
            ("small", 1, 2, 0, "int"),
            ("big", 2, 2, 1, "bigint"),
            ("real", 1, 3, 0, "double"),
            ("flag", 3, 2, 1, "boolean"),
            ("mixed", 5, 2, 0, "string"),
            ("blank", 6, 0, 2, "string"),
            ("unused", 1, 0, 0, "string"),
        ],
    )
