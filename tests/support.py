"""Helpers for running queries and comparing their rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabfit.tables.bounded import create_local_df

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, raw_line string"

Query = Callable[[SparkSession, str], DataFrame]


class Tables:
    """A directory of Parquet tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.folder = spark, data_dir
        self._duckdb = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._duckdb.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def frame(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def run(self, query: Query) -> list[dict]:
        return collect_records(query(self.spark, self.folder))

    def assert_matches_sql(self, query: Query, sql: str) -> None:
        result_df = query(self.spark, self.folder)
        expected = self._duckdb.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def make_line_rows(*files: Sequence[str]) -> list[tuple[int, int, int, str]]:
    """Build `LINE_SCHEMA` rows from files given as lists of lines. All numbering starts at 1."""
    lines = [
        (file_id, line_no, text)
        for file_id, file in enumerate(files, start=1)
        for line_no, text in enumerate(file, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def make_lines_df(spark: SparkSession, *files: Sequence[str]) -> DataFrame:
    return create_local_df(spark, make_line_rows(*files), LINE_SCHEMA)


def write_files(output_dir: Path, *files: Sequence[str]) -> str:
    """Write each list of lines to a file in `output_dir` and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for file_id, lines in enumerate(files, start=1):
        text = "".join(f"{line}\n" for line in lines)
        (output_dir / f"file-{file_id:03d}.txt").write_text(text, encoding="utf-8")
    return str(output_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def index_by_key(rows: Iterable[Mapping], key: str) -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows = list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance for floats."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_ids = []
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids.extend(range(first_job_id, scheduler.numTotalJobs()))


def _sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row.values() if isinstance(row, Mapping) else row) for row in rows]
    return sorted(tuples, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, Sequence):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
