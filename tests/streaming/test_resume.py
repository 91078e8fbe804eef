"""Recovery tests that stop each stream between inputs and replay a batch to simulate a crash."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tabfit.models.regression import fit_linear
from tabfit.operators.encoding import FeatureColumns
from tabfit.sources.datasets import stream_parquet
from tabfit.sources.forms import RequestSchema
from tabfit.streaming.ingest import ingest_csv_files, ingest_lines
from tabfit.streaming.monitoring import track_confusion, track_linear_fit, track_profile
from tabfit.streaming.requests import score_request_stream, track_daily_rejects
from tabfit.streaming.runs import StreamRun
from tabfit.streaming.upsert import UpsertTable, upsert_stream
from tabfit.tables.bounded import create_local_df
from tabfit.tables.versions import VersionedTable
from tests.support import LINE_SCHEMA, assert_same_rows, make_line_rows

REQUEST_TABLE_SCHEMA = (
    "request_id long, sent_at timestamp_ntz, model_name string, raw_line string"
)
REQUEST_SCHEMA = RequestSchema("double", {"x": "double"})
NOW = datetime(2030, 6, 1, 23, 59, 59)
LONG_AGO = datetime(2020, 1, 1)


class ParquetStreamSource:
    """A file source where each `deliver` call adds one Parquet file, read as one micro-batch."""

    def __init__(self, spark: SparkSession, root: Path, schema: str):
        self._spark = spark
        self._path = str(root / "inbox")
        self._schema = schema
        self.run = StreamRun(str(root / "run"))

    def deliver(self, *rows: tuple) -> DataFrame:
        batch_df = create_local_df(self._spark, rows, self._schema)
        batch_df.coalesce(1).write.mode("append").parquet(self._path)
        return stream_parquet(self._spark, self._path, self._schema, files_per_batch=1)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash right after writing the output."""
        commits_dir = Path(self.run.path("checkpoint")) / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def test_late_and_duplicate_requests_are_processed_exactly_once(spark, tmp_path):
    train_df = spark.range(5).selectExpr("id AS x", "2d * id AS label")
    model = fit_linear(train_df, FeatureColumns(numeric=("x",)))
    source = ParquetStreamSource(spark, tmp_path, REQUEST_TABLE_SCHEMA)
    valid = (1, NOW, "double", "4")
    invalid = (2, NOW, "double", "four")
    score_request_stream(
        source.deliver(valid, valid, invalid, (3, NOW, "other", "1")),
        REQUEST_SCHEMA,
        model,
        source.run,
    )
    source.forget_last_commit()
    stream_df = source.deliver(invalid, valid, (4, LONG_AGO, "double", "-1"))
    result = score_request_stream(stream_df, REQUEST_SCHEMA, model, source.run)
    assert_same_rows(
        result.accepted.select("request_id", "prediction"), [(1, 8.0), (4, -2.0)]
    )
    assert_same_rows(result.quarantined, [(2, "invalid fields: x", "four")])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_daily_rejects_count_each_request_once(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, REQUEST_TABLE_SCHEMA)
    valid = (1, NOW, "double", "4")
    invalid = (2, NOW, "double", None)
    track_daily_rejects(source.deliver(valid, invalid), [REQUEST_SCHEMA], source.run)
    source.forget_last_commit()
    totals_df = track_daily_rejects(
        source.deliver(invalid, (3, LONG_AGO, None, "4")), [REQUEST_SCHEMA], source.run
    )
    assert_same_rows(
        totals_df, [(NOW.date(), "double", 2, 1), (LONG_AGO.date(), "other", 1, 1)]
    )


def test_streaming_profile_matches_full_dataset_profile(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "x int")
    track_profile(source.deliver((1,), (None,)), ["x"], source.run)
    source.forget_last_commit()
    profile_df = track_profile(source.deliver((3,), (5,)), ["x"], source.run)
    assert_same_rows(profile_df, [("x", 3, 3, 3.0, 2.0, 1.0, 5.0)])


def test_streaming_confusion_matrix_counts_each_row_once(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "label int, prediction int")
    track_confusion(source.deliver((0, 0), (0, 1)), [0, 1], source.run)
    source.forget_last_commit()
    matrix_df = track_confusion(source.deliver((0, 0), (0, 0)), [0, 1], source.run)
    cells = [(0, 0, 3, 4), (0, 1, 1, 4), (1, 0, 0, 0), (1, 1, 0, 0)]
    assert_same_rows(matrix_df, [(*cell, 0.75) for cell in cells])


def test_refit_publishes_after_each_batch_and_matches_full_dataset_fit(spark, tmp_path):
    points = [(0.0, 1.0), (1.0, 3.5), (2.0, 4.0), (5.0, 12.0)]
    source = ParquetStreamSource(spark, tmp_path, "x double, label double")
    assert track_linear_fit(source.deliver(), ["x"], source.run).count() == 0
    track_linear_fit(source.deliver(points[0]), ["x"], source.run)
    assert len(VersionedTable(spark, source.run.path("coefficients")).versions()) == 2
    source.forget_last_commit()
    coefficients_df = track_linear_fit(source.deliver(*points[1:]), ["x"], source.run)
    slope, intercept = np.polyfit(*zip(*points), deg=1)
    assert_same_rows(
        coefficients_df.drop("rmse"), [("x", slope, 4), ("intercept", intercept, 4)]
    )


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "key int, time int, value string")
    upsert_stream(
        source.deliver((1, 5, "new"), (2, 1, "old")),
        "key",
        ["time"],
        source.run,
        "table",
    )
    source.forget_last_commit()
    stream_df = source.deliver(
        (1, 4, "old"), (2, 2, "new"), (3, 0, "new"), (3, 0, "new")
    )
    upserted_df = upsert_stream(stream_df, "key", ["time"], source.run, "table")
    assert_same_rows(upserted_df, [(1, 5, "new"), (2, 2, "new"), (3, 0, "new")])


def test_upsert_table_returns_latest_rows_before_and_after_each_merge(spark, folder):
    rng, latest_by_key = np.random.default_rng(2), {}
    schema = create_local_df(spark, [], "key long, time long").schema
    table = UpsertTable(folder, schema, "key", ["time"], merge_every=3)
    for batch_id in range(5):
        rows = rng.integers(0, 12, (8, 2)).tolist()
        for key, time in rows:
            latest_by_key[key] = max(time, latest_by_key.get(key, time))
        table.upsert(create_local_df(spark, rows, schema), batch_id)
        assert_same_rows(table.read(spark), latest_by_key.items())


def test_lines_are_buffered_until_header_arrives(spark, tmp_path):
    header_1, a, b, header_2, c, invalid, _, orphan = make_line_rows(
        ["n;word", "1;a,a", "2;b"], ["n,word", "3,c;c", "x,d"], ["n,word", "5,e"]
    )
    source = ParquetStreamSource(spark, tmp_path, LINE_SCHEMA)
    types = {"n": "int", "word": "string"}
    partial_result = ingest_lines(
        source.deliver(header_1, a, c, orphan), types, source.run
    )
    assert_same_rows(partial_result.accepted.select(*types), [(1, "a,a")])
    source.forget_last_commit()
    source.deliver(invalid)
    ingested = ingest_lines(source.deliver(b, header_2), types, source.run)
    assert_same_rows(
        ingested.accepted.select(*types), [(1, "a,a"), (2, "b"), (3, "c;c")]
    )
    assert_same_rows(ingested.quarantined, [(6, 2, 3, "invalid fields: n", "x,d")])


def test_buffered_lines_are_written_once_and_reread_only_when_header_arrives(
    spark, tmp_path
):
    header, early_line, other_header, *other_lines = make_line_rows(
        ["n", "0"], ["n", "1", "2"]
    )
    source = ParquetStreamSource(spark, tmp_path, LINE_SCHEMA)
    types = {"n": "int"}
    ingest_lines(source.deliver(early_line, other_header), types, source.run)
    rows_dir = Path(source.run.path("rows"))
    (buffer_file,) = rows_dir.glob("*/outcome=waiting/*.parquet")
    content = buffer_file.read_bytes()
    # Deliberately corrupt the file so that any batch that reads it fails.
    buffer_file.write_bytes(bytes(len(content)))
    for line in other_lines:
        ingest_lines(source.deliver(line), types, source.run)
    buffer_file.write_bytes(content)
    ingest_lines(source.deliver(header), types, source.run)
    source.forget_last_commit()
    ingested = ingest_lines(source.deliver(), types, source.run)
    assert_same_rows(ingested.accepted.select("n"), [(0,), (1,), (2,)])
    assert list(rows_dir.glob("*/outcome=waiting/*.parquet")) == [buffer_file]


def test_csv_files_are_ingested_once_with_per_file_delimiter(spark, tmp_path):
    input_dir = tmp_path / "csv"
    run = StreamRun(str(tmp_path / "run"))
    input_dir.mkdir()
    files = {
        "a.csv": 'n,word\n1,"a,a"\n 2,b\n',
        "b [1].csv": "n;word\n3;c,c\n4;d;extra\n",
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
        ingested = ingest_csv_files(
            spark, str(input_dir), {"n": "int", "word": "string"}, run
        )
    assert_same_rows(
        ingested.accepted.drop("file_path"), [(2, 1, "a,a"), (2, 3, "c,c")]
    )
    assert_same_rows(
        ingested.quarantined.drop("file_path"),
        [
            (3, "invalid fields: n", " 2,b"),
            (3, "expected 2 fields, found 3", "4;d;extra"),
        ],
    )


def test_batch_failure_stops_stream_and_propagates_error(spark, tmp_path):
    def raise_publish_error(totals_df: DataFrame) -> DataFrame:
        raise ValueError("cannot publish")

    source = ParquetStreamSource(spark, tmp_path, "x int")
    with pytest.raises(Exception, match="cannot publish"):
        source.run.publish(
            source.deliver((1,)).groupBy().count(), "totals", raise_publish_error
        )
    assert not spark.streams.active
