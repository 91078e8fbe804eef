"""Streaming subcommands that process incoming files and resume from OUTPUT on restart."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tabfit.cli.commands import (
    DATASET_OPTION,
    DATASETS,
    LINE_INPUT_OPTION,
    MODEL_OPTION,
    Commands,
    Tables,
    to_output_tables,
    option,
)
from tabfit.functions.parsing import NON_FINITE_LITERALS
from tabfit.models.store import load_model
from tabfit.operators.profiling import numeric_columns
from tabfit.plans.bank.problem import FULL_REQUEST_SCHEMA, SHORT_REQUEST_SCHEMA
from tabfit.plans.catalog import CELL_LINES, HOME_PRICES, PASSENGERS, SCORE_REQUESTS
from tabfit.plans.cells.jobs import project_line_stream
from tabfit.plans.home_prices.jobs import track_price_model
from tabfit.plans.housing.problem import HOUSING_REQUEST_SCHEMA
from tabfit.plans.housing.requests import upsert_latest_valuations
from tabfit.plans.passengers.problems import PASSENGER_REQUEST_SCHEMA
from tabfit.plans.passengers.survival import track_survival_confusion
from tabfit.plans.requests.jobs import REQUEST_SCHEMAS
from tabfit.sources.datasets import stream_parquet
from tabfit.streaming.ingest import ingest_csv_files
from tabfit.streaming.monitoring import track_profile
from tabfit.streaming.requests import (
    score_request_stream,
    score_request_files,
    track_daily_rejects,
)
from tabfit.streaming.runs import StreamRun

commands = Commands()

INTERVAL_OPTION = option(
    "--interval", help="keep running, with a batch every e.g. '10 seconds'"
)
REQUEST_SCHEMAS_BY_NAME = {
    "bank": FULL_REQUEST_SCHEMA,
    "bank-short": SHORT_REQUEST_SCHEMA,
    "passenger": PASSENGER_REQUEST_SCHEMA,
    "housing": HOUSING_REQUEST_SCHEMA,
}


@commands.job(DATASET_OPTION, INTERVAL_OPTION)
def ingest_files(spark: SparkSession, args: Namespace) -> Tables:
    """Append comma- and semicolon-separated files to a typed table as they arrive."""
    types = DATASETS[args.dataset].types
    return to_output_tables(
        ingest_csv_files(spark, args.input, types, _run(args), NON_FINITE_LITERALS)
    )


@commands.job(
    LINE_INPUT_OPTION,
    MODEL_OPTION,
    option("--form", choices=REQUEST_SCHEMAS_BY_NAME, required=True),
    INTERVAL_OPTION,
)
def answer_requests(spark: SparkSession, args: Namespace) -> Tables:
    """Score incoming requests with a saved model."""
    request_schema = REQUEST_SCHEMAS_BY_NAME[args.form]
    model = load_model(spark, args.model)
    if args.format == "text":
        return to_output_tables(
            score_request_files(spark, args.input, request_schema, model, _run(args))
        )
    requests = stream_parquet(spark, args.input, SCORE_REQUESTS.schema)
    return to_output_tables(
        score_request_stream(requests, request_schema, model, _run(args))
    )


@commands.job(INTERVAL_OPTION)
def daily_rejects(spark: SparkSession, args: Namespace) -> Tables:
    """Count rejected requests per day and model in a Parquet stream."""
    requests = stream_parquet(spark, args.input, SCORE_REQUESTS.schema)
    return {"daily_rejects": track_daily_rejects(requests, REQUEST_SCHEMAS, _run(args))}


@commands.job(MODEL_OPTION, INTERVAL_OPTION)
def latest_valuations(spark: SparkSession, args: Namespace) -> Tables:
    """Upsert the latest home valuation per session from a Parquet stream of requests."""
    requests = stream_parquet(spark, args.input, SCORE_REQUESTS.schema)
    model = load_model(spark, args.model)
    return {"valuations": upsert_latest_valuations(requests, model, _run(args))}


@commands.job(DATASET_OPTION, INTERVAL_OPTION)
def running_profile(spark: SparkSession, args: Namespace) -> Tables:
    """Maintain a running profile of the numeric columns in a Parquet stream."""
    dataset = DATASETS[args.dataset]
    df = stream_parquet(spark, args.input, dataset.schema).drop(dataset.key)
    return {"profile": track_profile(df, numeric_columns(df), _run(args))}


@commands.job(INTERVAL_OPTION)
def refit_home_prices(spark: SparkSession, args: Namespace) -> Tables:
    """Refit the linear price model on all listings seen so far in a Parquet stream."""
    listings = stream_parquet(spark, args.input, HOME_PRICES.schema)
    return {"coefficients": track_price_model(listings, _run(args))}


@commands.job(MODEL_OPTION, INTERVAL_OPTION)
def survival_confusion(spark: SparkSession, args: Namespace) -> Tables:
    """Maintain a survival model's confusion matrix over a Parquet stream of passengers."""
    passengers = stream_parquet(spark, args.input, PASSENGERS.schema)
    model = load_model(spark, args.model)
    return {"confusion": track_survival_confusion(passengers, model, _run(args))}


@commands.job(MODEL_OPTION, INTERVAL_OPTION)
def project_cells(spark: SparkSession, args: Namespace) -> Tables:
    """Project a Parquet stream of sample lines onto saved principal components."""
    lines = stream_parquet(spark, args.input, CELL_LINES.schema)
    return to_output_tables(
        project_line_stream(lines, load_model(spark, args.model), _run(args))
    )


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.output, args.interval)
