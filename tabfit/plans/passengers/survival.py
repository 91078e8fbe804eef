"""Logistic regression for passenger survival: training, evaluation and stream scoring."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.models.classification import Classifier
from tabfit.models.logistic import BinaryLogistic, fit_logistic, newton_step
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.frames import top_n_rows, describe_schema
from tabfit.plans.catalog import PASSENGERS, SCORE_REQUESTS
from tabfit.plans.holdout import binary_scores, classify_holdout
from tabfit.plans.passengers.problems import (
    PASSENGER_REQUEST_SCHEMA,
    SURVIVAL_PROBLEM,
    COMPLETE_CASE_SURVIVAL_PROBLEM,
)
from tabfit.plans.results import JobResult
from tabfit.streaming.monitoring import track_confusion
from tabfit.streaming.requests import score_request_stream
from tabfit.streaming.runs import StreamRun


def fit_survival_model(
    train: DataFrame, features: FeatureColumns = SURVIVAL_PROBLEM.features
) -> Classifier:
    """Fit the categorical encoder and an unregularized logistic regression on labelled passengers.

    Per-passenger probabilities are published, so a final Newton step refines the fit to full
    precision.
    """
    model = fit_logistic(train, features)
    return newton_step(model, train) if isinstance(model, BinaryLogistic) else model


def evaluate_survival(passengers: DataFrame) -> JobResult:
    """Run a holdout evaluation on complete cases, adding the input schema and a preview."""
    return classify_holdout(
        passengers, COMPLETE_CASE_SURVIVAL_PROBLEM, fit_survival_model
    ).with_tables(
        input_schema=describe_schema(passengers),
        preview=top_n_rows(passengers, 5, ["passenger_id"], "row_no"),
    )


def track_survival_confusion(
    passengers: DataFrame, model: Classifier, run: StreamRun
) -> DataFrame:
    """Maintain a running confusion matrix over the test split of the passenger stream."""
    _, test = SURVIVAL_PROBLEM.train_test(passengers)
    return track_confusion(model.score(test), SURVIVAL_PROBLEM.classes, run)


def passenger_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and accuracy for complete cases in the test set."""
    return evaluate_survival(PASSENGERS.table(spark, data_dir)).tables["confusion"]


def passenger_holdout_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival probabilities for the test set; name, ticket and cabin are not required."""
    train, test = SURVIVAL_PROBLEM.train_test(PASSENGERS.table(spark, data_dir))
    return binary_scores(
        fit_survival_model(train).predict(test), "passenger_id", "label"
    )


def passenger_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of passenger requests with the survival model."""
    model = fit_survival_model(
        COMPLETE_CASE_SURVIVAL_PROBLEM.train(PASSENGERS.table(spark, data_dir))
    )
    run = StreamRun.fresh(spark, "passenger-requests")
    scores = score_request_stream(
        SCORE_REQUESTS.stream(spark, data_dir), PASSENGER_REQUEST_SCHEMA, model, run
    )
    return binary_scores(scores.lines, "request_id", "status")


def passenger_confusion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all passengers and return the final confusion matrix for the test split."""
    model = fit_survival_model(
        SURVIVAL_PROBLEM.train(PASSENGERS.table(spark, data_dir))
    )
    run = StreamRun.fresh(spark, "passenger-confusion")
    return track_survival_confusion(PASSENGERS.stream(spark, data_dir), model, run)
