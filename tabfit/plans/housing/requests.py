"""Streaming jobs that score home valuation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.answering import score_requests
from tabfit.models.regression import Regressor
from tabfit.plans.catalog import HOUSING_TRACTS, SCORE_REQUESTS
from tabfit.plans.housing.problem import HOUSING_REQUEST_SCHEMA
from tabfit.plans.housing.valuation import fit_valuation_model
from tabfit.streaming.requests import score_request_stream
from tabfit.streaming.runs import StreamRun
from tabfit.streaming.upsert import upsert_stream


def upsert_latest_valuations(
    requests: DataFrame, model: Regressor, run: StreamRun
) -> DataFrame:
    """Upsert the prediction for each session's latest valid request into ``valuations``.

    The latest ``sent_at`` wins, then the highest ``request_id``, so late and duplicate rows are safe.
    """
    session_requests = HOUSING_REQUEST_SCHEMA.addressed(requests).filter(
        F.col("session_id").isNotNull()
    )
    scored = score_requests(session_requests, HOUSING_REQUEST_SCHEMA, model).accepted
    valuations = scored.select("session_id", "sent_at", "request_id", "prediction")
    return upsert_stream(
        valuations, "session_id", ["sent_at", "request_id"], run, "valuations"
    )


def housing_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of housing requests with the valuation model."""
    model = fit_valuation_model(HOUSING_TRACTS.table(spark, data_dir))
    run = StreamRun.fresh(spark, "housing-requests")
    scores = score_request_stream(
        SCORE_REQUESTS.stream(spark, data_dir), HOUSING_REQUEST_SCHEMA, model, run
    )
    return scores.lines.select("request_id", "status", "prediction")


def housing_latest_valuation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return the latest valuation for each session."""
    model = fit_valuation_model(HOUSING_TRACTS.table(spark, data_dir))
    run = StreamRun.fresh(spark, "housing-valuations")
    latest = upsert_latest_valuations(
        SCORE_REQUESTS.stream(spark, data_dir), model, run
    )
    return latest.select("session_id", "request_id", "prediction")
