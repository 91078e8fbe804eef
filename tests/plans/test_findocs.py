import pytest

from tabfit.plans.findocs import jobs, sql
from tests.plans.checks import parametrize_queries
from tests.support import assert_same_rows, make_lines_df


@parametrize_queries(
    (jobs.findoc_numbers_job, sql.DOCUMENT_NUMBERS),
    (jobs.findoc_text_load, sql.TEXT_TABLE),
    (jobs.findoc_first_rows, sql.FIRST_ROWS),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_columns_use_header_names_and_remain_strings(spark):
    lines_df = make_lines_df(
        spark, ["NOTE,ID,DOCUMENT_NUMBER", "a,1,007", "b,2, 1E5 ", "c,3"]
    )
    result = jobs.extract_document_numbers(lines_df)
    assert_same_rows(result.tables["numbers"], [(2, "007"), (3, " 1E5 "), (4, None)])
    preview_df = result.tables["preview"]
    assert preview_df.columns == ["row_no", "line_id", "NOTE", "ID", "DOCUMENT_NUMBER"]


def test_files_without_document_number_column_are_rejected(spark):
    with pytest.raises(
        ValueError, match="Missing columns: DOCUMENT_NUMBER. Found: ID, AMOUNT"
    ):
        jobs.extract_document_numbers(make_lines_df(spark, ["ID,AMOUNT", "1,2.50"]))


@pytest.mark.parametrize("header", ["ID,AMOUNT,T", "DOCUMENT_NUMBER,ID", "ID"])
def test_error_identifies_file_with_missing_or_reordered_column(spark, header):
    valid_file = ["ID,DOCUMENT_NUMBER", "1,007"]
    with pytest.raises(ValueError, match="File 2 lacks or has moved: DOCUMENT_NUMBER"):
        jobs.extract_document_numbers(
            make_lines_df(spark, valid_file, [header, "2,99.50"], valid_file)
        )
