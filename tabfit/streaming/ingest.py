"""Streaming ingestion of text and CSV files into a typed table."""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.sources.datasets import FILES_PER_BATCH
from tabfit.sources.exports import NO_HEADER_REASON, parse_export, cast_fields
from tabfit.sources.lines import (
    LINE_TYPES,
    is_header,
    read_lines,
    detect_separator,
    split_data_lines,
)
from tabfit.sources.quarantine import Screened
from tabfit.sources.readers import build_schema
from tabfit.streaming.runs import StreamRun
from tabfit.streaming.upsert import UpsertTable
from tabfit.tables.bounded import create_local_df
from tabfit.tables.versions import VersionedTable
from tabfit.tables.workspace import ScratchDirectory

AWAITING_HEADER = "waiting"
# Per-file state as of a batch: the separator if known, otherwise the batches with buffered lines.
_FILE_STATE_TYPES = {
    "file_id": "bigint",
    "sep": "string",
    "waits_in": "array<bigint>",
    "batch": "bigint",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    run: StreamRun,
    non_finite: Collection[str] = (),
) -> Screened:
    """Append a streaming line table to the ``rows`` table using a declared schema.

    Parsing a line requires the separator from its file's header, but a file's lines can arrive out
    of order across batches, so separators are tracked in the ``files`` table. A line that arrives
    before its header is buffered once, as ``waiting``, and reread only by the header's batch.
    """
    row_schema = build_schema(
        {**LINE_TYPES, **types, "reason": "string", "outcome": "string"}
    )
    state_table = UpsertTable(
        run.path("files"), build_schema(_FILE_STATE_TYPES), "file_id", ["batch"]
    )
    is_waiting = F.col("outcome") == AWAITING_HEADER

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        rows_table = VersionedTable(batch.sparkSession, run.path("rows"))
        with ScratchDirectory(batch.sparkSession) as scratch:
            file_state = scratch.store(
                _get_batch_file_state(batch, state_table), "files"
            )
            ready_files = file_state.filter(
                F.isnotnull("sep") & F.isnotnull("waits_in")
            )
            versions = ready_files.select(F.explode("waits_in")).distinct().collect()
            buffered = rows_table.read_versions(
                row_schema, [version for (version,) in versions]
            ).filter(is_waiting)
            pending = batch.union(
                buffered.join(ready_files, "file_id", "semi").select(batch.columns)
            )
            split_lines = split_data_lines(
                pending, file_state.select("file_id", "sep"), how="left"
            )
            typed_lines = cast_fields(split_lines, types, non_finite).lines
            outcome = F.when(
                F.col("reason") == NO_HEADER_REASON, AWAITING_HEADER
            ).otherwise(F.col("outcome"))
            rows_table.publish(
                typed_lines.withColumn("outcome", outcome),
                batch_id,
                partition_by=["outcome"],
            )

            # Update the file state last so that a retried batch sees the same state as before.
            current_batch = F.lit(batch_id).cast("bigint")
            buffered_batches = F.array_append(
                F.coalesce("waits_in", F.array()), current_batch
            )
            waits_in = F.when(F.isnull("sep"), buffered_batches)
            state_table.upsert(
                file_state.withColumns({"waits_in": waits_in, "batch": current_batch}),
                batch_id,
            )

    run.for_each_batch(lines.select(*LINE_TYPES), ingest_batch)
    table = VersionedTable(lines.sparkSession, run.path("rows"))
    return Screened(table.read(row_schema).filter(~is_waiting))


def ingest_csv_files(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    run: StreamRun,
    non_finite: Collection[str] = (),
) -> Screened:
    """Append incoming CSV files to the ``rows`` table, detecting the separator per file."""
    return ingest_text_files(
        spark, path, lambda lines: parse_export(lines, types, non_finite), run, "rows"
    )


def ingest_text_files(
    spark: SparkSession,
    path: str,
    parser: Callable[[DataFrame], Screened],
    run: StreamRun,
    table_name: str,
) -> Screened:
    """Parse incoming text files with ``parser`` and append the results to ``table_name``.

    Only file paths are streamed, at most ``FILES_PER_BATCH`` per batch. The files are then read as
    a line table, large ones in parallel, and each line keeps its ``file_path`` and ``line_no``.
    """

    def parse_lines(lines: DataFrame) -> DataFrame:
        return parser(lines).lines.drop("line_id", "file_id")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch.collect()
        ]
        if escaped_paths:
            table = VersionedTable(batch.sparkSession, run.path(table_name))
            table.publish(
                parse_lines(read_lines(batch.sparkSession, escaped_paths)),
                batch_id,
                ["outcome"],
            )

    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    run.for_each_batch(
        reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA).select("path"),
        append_batch,
    )
    empty_df = create_local_df(
        spark, [], build_schema({**LINE_TYPES, "file_path": "string"})
    )
    return Screened(
        VersionedTable(spark, run.path(table_name)).read(parse_lines(empty_df).schema)
    )


def _get_batch_file_state(batch: DataFrame, state_table: UpsertTable) -> DataFrame:
    """Return the state of the batch's files, filling in separators from newly arrived headers."""
    header = F.min_by("raw_line", F.when(is_header(), F.col("line_id")))
    batch_files = batch.groupBy("file_id").agg(header.alias("header"))
    sep = F.coalesce(
        "sep", F.when(F.isnotnull("header"), detect_separator(F.col("header")))
    )
    previous_state = state_table.read(batch.sparkSession)
    return (
        batch_files.join(previous_state, "file_id", "left")
        .withColumn("sep", sep)
        .drop("header")
    )
