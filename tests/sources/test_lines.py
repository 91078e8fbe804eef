import pytest

from tabfit.sources.lines import (
    get_most_common_header,
    filter_data_lines,
    parse_file_headers,
    read_lines,
)
from tests.support import (
    assert_same_rows,
    make_line_rows,
    make_lines_df,
    settings,
    write_files,
)

FILES = [
    ["header", *(f"line {i}" if i % 7 else "" for i in range(300))],
    ["only a header"],
]


@pytest.mark.parametrize("block_size", ["128m", "200b"])
def test_line_numbering_is_independent_of_partitioning(spark, tmp_path, block_size):
    path = write_files(tmp_path, *FILES)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        lines_df = read_lines(spark, path)
    sorted_rows = lines_df.orderBy("line_id").collect()
    assert [row[1:4] for row in sorted_rows] == [
        row[1:] for row in make_line_rows(*FILES)
    ]
    assert [row.line_id for row in sorted_rows] == [*range(1, 302), 2**36 + 1]
    assert sorted_rows[-1].file_path.endswith("file-002.txt")


def test_headers_and_blank_lines_are_filtered_out(spark):
    lines_df = make_lines_df(spark, ["h", "", "   ", "\t", " a "])
    assert_same_rows(
        filter_data_lines(lines_df).select("raw_line"), [("\t",), (" a ",)]
    )


def test_delimiter_is_detected_per_file(spark):
    lines_df = make_lines_df(spark, ["a,b", "1;2"], ["a,x;b"], ["lost", "1,2"])
    lines_df = lines_df.filter("raw_line != 'lost'")
    assert_same_rows(
        parse_file_headers(lines_df), [(1, ",", ["a", "b"]), (2, ";", ["a,x", "b"])]
    )


def test_column_names_come_from_most_common_header(spark):
    lines_df = make_lines_df(spark, ["a"], ["x,y"], ["x,y"])
    assert get_most_common_header(lines_df) == ["x", "y"]
    assert get_most_common_header(lines_df.limit(0)) == []
