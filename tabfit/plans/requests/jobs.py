"""Schema validation of scoring requests, with per-request results and daily totals."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.plans.bank.problem import FULL_REQUEST_SCHEMA
from tabfit.plans.catalog import SCORE_REQUESTS
from tabfit.plans.housing.problem import HOUSING_REQUEST_SCHEMA
from tabfit.plans.passengers.problems import PASSENGER_REQUEST_SCHEMA
from tabfit.sources.forms import validate_requests
from tabfit.streaming.requests import track_daily_rejects
from tabfit.streaming.runs import StreamRun

REQUEST_SCHEMAS = (
    FULL_REQUEST_SCHEMA,
    PASSENGER_REQUEST_SCHEMA,
    HOUSING_REQUEST_SCHEMA,
)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, missing fields and invalid fields for each distinct request."""
    requests = SCORE_REQUESTS.table(spark, data_dir).select(
        "request_id", "model_name", "raw_line"
    )
    validated = validate_requests(requests, REQUEST_SCHEMAS)
    # Deduplicate last: duplicates get identical results, which are much cheaper to shuffle than raw lines.
    return validated.select(
        "request_id", "status", "missing_fields", "invalid_fields"
    ).distinct()


def request_daily_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return total and rejected counts per day and model."""
    run = StreamRun.fresh(spark, "daily-rejects")
    return track_daily_rejects(
        SCORE_REQUESTS.stream(spark, data_dir), REQUEST_SCHEMAS, run
    )
