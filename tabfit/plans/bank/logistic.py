"""Logistic regression for subscription prediction: training, diagnostics and scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.answering import score_requests
from tabfit.models.classification import Classifier
from tabfit.models.logistic import fit_logistic
from tabfit.models.store import load_model, save_model
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.evaluation import accuracy, confusion_matrix, is_correct
from tabfit.operators.splits import part
from tabfit.plans.bank.problem import (
    FEATURES,
    FULL_REQUEST_SCHEMA,
    SHORT_FEATURES,
    SHORT_REQUEST_SCHEMA,
    SUBSCRIPTION_PROBLEM,
)
from tabfit.plans.bank.samples import sample_balanced
from tabfit.plans.catalog import BANK_CONTACTS, SCORE_REQUESTS
from tabfit.plans.holdout import binary_scores, classify_holdout
from tabfit.plans.results import JobResult
from tabfit.streaming.requests import score_request_stream
from tabfit.streaming.runs import StreamRun
from tabfit.tables.bounded import create_local_df
from tabfit.tables.versions import VersionedTable
from tabfit.tables.workspace import new_run_path


def fit_subscription_model(
    contacts: DataFrame, features: FeatureColumns = FEATURES
) -> Classifier:
    """Fit the feature encoder and logistic regression model on the training set."""
    return fit_logistic(SUBSCRIPTION_PROBLEM.train(contacts), features)


def evaluate_logistic(
    contacts: DataFrame, features: FeatureColumns = FEATURES
) -> JobResult:
    """Train the logistic regression model and evaluate it on the holdout set."""
    return classify_holdout(
        contacts, replace(SUBSCRIPTION_PROBLEM, features=features), fit_logistic
    )


def score_open_contacts(contacts: DataFrame, output_dir: str) -> DataFrame:
    """Train on all labelled contacts, save and reload the model, then score unlabelled contacts.

    Scores are deduplicated by contact and replace those of previous runs in ``output_dir``.
    """
    spark = contacts.sparkSession
    save_model(
        spark,
        fit_logistic(SUBSCRIPTION_PROBLEM.rows(contacts), FEATURES),
        f"{output_dir}/model",
    )
    model = load_model(spark, f"{output_dir}/model")
    scored_df = model.score(contacts.filter(F.col("y").isNull()).drop("y"))
    scores = binary_scores(scored_df, "contact_id", "status").dropDuplicates(
        ["contact_id"]
    )
    return VersionedTable(spark, f"{output_dir}/scores").publish(scores)


def bank_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression confusion matrix and accuracy on the holdout set."""
    return evaluate_logistic(BANK_CONTACTS.table(spark, data_dir)).tables["confusion"]


def bank_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds coefficients by feature and category, with the training log loss."""
    model = fit_subscription_model(BANK_CONTACTS.table(spark, data_dir))
    terms = model.coefficients().items()
    coefficients = create_local_df(spark, terms, "term string, coefficient double")
    return coefficients.withColumn("log_loss", F.lit(model.log_loss))


def bank_branch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy per branch, treating null branch IDs as one group."""
    train_df, test_df = SUBSCRIPTION_PROBLEM.train_test(
        BANK_CONTACTS.table(spark, data_dir)
    )
    predictions = fit_logistic(train_df, FEATURES).predict(test_df)
    return predictions.groupBy("branch_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(is_correct()).alias("n_correct"),
        accuracy().alias("accuracy"),
    )


def bank_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for a baseline that predicts the previous campaign's outcome.

    Class 2 means the baseline abstains.
    """
    previous_outcome = F.col("poutcome")
    baseline = (
        F.when(previous_outcome == "success", 1)
        .when(previous_outcome == "failure", 0)
        .otherwise(2)
    )
    contacts = BANK_CONTACTS.table(spark, data_dir)
    predictions = contacts.select(
        F.col("y").alias("label"), baseline.alias("prediction")
    )
    return confusion_matrix(predictions).drop("n_label")


def bank_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class recall with train and test sets balanced to better detect subscribers.

    A small training sample can miss rare categories, so unseen categories are encoded as the
    feature's least frequent category.
    """
    sample_df = sample_balanced(
        SUBSCRIPTION_PROBLEM.split(BANK_CONTACTS.table(spark, data_dir))
    )
    scored_df = fit_logistic(part(sample_df, "train"), FEATURES).score(
        sample_df, unseen_as_rarest=True
    )
    is_test = F.col("split") == "test"
    counts = scored_df.groupBy("label").agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & is_correct()).alias("n_correct"),
    )
    return counts.withColumn("recall", F.try_divide("n_correct", "n_test"))


def bank_open_contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subscription probability for each contact whose outcome is not yet known."""
    contacts = BANK_CONTACTS.table(spark, data_dir)
    return score_open_contacts(contacts, new_run_path(spark, "open-contacts"))


def bank_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests with the logistic regression model."""
    model = fit_subscription_model(BANK_CONTACTS.table(spark, data_dir))
    run = StreamRun.fresh(spark, "bank-requests")
    responses = score_request_stream(
        SCORE_REQUESTS.stream(spark, data_dir), FULL_REQUEST_SCHEMA, model, run
    )
    return binary_scores(responses.lines, "request_id", "status")


def bank_short_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with too few fields for the full model using a four-feature fallback."""
    model = fit_subscription_model(BANK_CONTACTS.table(spark, data_dir), SHORT_FEATURES)
    requests = FULL_REQUEST_SCHEMA.addressed(SCORE_REQUESTS.table(spark, data_dir))
    non_null_requests = requests.select("request_id", "raw_line").dropna()
    short_requests = non_null_requests.filter(
        FULL_REQUEST_SCHEMA.is_too_short()
    ).distinct()
    return binary_scores(
        score_requests(short_requests, SHORT_REQUEST_SCHEMA, model).lines,
        "request_id",
        "status",
    )
