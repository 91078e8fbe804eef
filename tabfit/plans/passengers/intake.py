"""Ingestion of passenger export files and scoring requests into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.plans.catalog import (
    EXPORT_LINES,
    PASSENGERS,
    SCORE_REQUESTS,
    filter_export_lines,
)
from tabfit.plans.passengers.problems import PASSENGER_REQUEST_SCHEMA
from tabfit.sources.quarantine import Screened
from tabfit.streaming.ingest import ingest_lines
from tabfit.streaming.runs import StreamRun
from tabfit.tables.workspace import new_run_path


def ingest_requests(requests: DataFrame, output_dir: str) -> Screened:
    """Deduplicate, parse and store passenger requests, quarantining malformed ones."""
    lines = (
        PASSENGER_REQUEST_SCHEMA.addressed(requests)
        .select("request_id", "raw_line")
        .distinct()
    )
    return PASSENGER_REQUEST_SCHEMA.screen(lines).store(output_dir)


def passenger_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid passenger requests as a table that any survival model can score."""
    requests = SCORE_REQUESTS.table(spark, data_dir)
    return ingest_requests(
        requests, new_run_path(spark, "passenger-request-table")
    ).accepted


def passenger_export_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all passenger export files and return the resulting typed table."""
    lines = filter_export_lines(EXPORT_LINES.stream(spark, data_dir), PASSENGERS)
    run = StreamRun.fresh(spark, "passenger-ingest")
    ingested = ingest_lines(lines, PASSENGERS.types, run, non_finite=["NaN"])
    return ingested.accepted.select("line_id", *PASSENGERS.types)
