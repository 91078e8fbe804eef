import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.plans.passengers import features, intake, quality, sql, survival, travel
from tabfit.plans.passengers.problems import PASSENGER_REQUEST_SCHEMA
from tests import brute_force
from tests.plans.checks import (
    assert_binary_scores,
    assert_confusion_matches,
    parametrize_queries,
    request_lines,
    statuses_by_key,
)
from tests.support import Tables, assert_same_rows, index_by_key

CATEGORICAL_FEATURES = ["sex", "embarked"]
NUMERIC_FEATURES = ["age", "sibsp", "parch", "fare"]
UNUSED_COLUMNS = ["full_name", "ticket", "cabin"]


def split_complete_rows(
    tables: Tables, *extra_required_cols: str
) -> tuple[list[dict], list[dict]]:
    required_cols = [
        "pclass",
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        *extra_required_cols,
    ]
    rows = brute_force.filter_complete(tables.rows("passengers"), required_cols)
    return brute_force.train_test(rows, "passenger_id")


def fit_reference_survival_model(
    tables: Tables, *extra_required_cols: str
) -> tuple[brute_force.Logistic, list[dict]]:
    splits = split_complete_rows(tables, *extra_required_cols)
    train, test = (
        [row for row in split if row["survived"] in (0, 1)] for split in splits
    )
    return (
        brute_force.Logistic(
            train, "survived", CATEGORICAL_FEATURES, ["pclass", *NUMERIC_FEATURES]
        ),
        test,
    )


def fit_reference_class_model(
    tables: Tables,
) -> tuple[brute_force.Logistic, list[dict]]:
    train, test = (
        [r for r in split if r["pclass"] in (1, 2, 3)]
        for split in split_complete_rows(tables)
    )
    model = brute_force.Logistic(
        train, "pclass", CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )
    return model, model.known(test)


def check_class_probabilities(scores: list[dict], scoreable: list[dict]) -> np.ndarray:
    """Validate passenger class scores and return the probabilities in ``scoreable`` order."""
    scores = index_by_key(scores, "passenger_id")
    assert len(scores) == len(scoreable)
    ordered_scores = [scores[row["passenger_id"]] for row in scoreable]
    probabilities = brute_force.to_matrix(ordered_scores, ["p1", "p2", "p3"])
    assert [row["label"] for row in ordered_scores] == [
        row["pclass"] for row in scoreable
    ]
    assert [row["prediction"] for row in ordered_scores] == list(
        probabilities.argmax(axis=1) + 1
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    return probabilities


@parametrize_queries(
    (quality.passenger_schema_report, sql.SCHEMA_REPORT),
    (quality.passenger_text_profile, sql.TEXT_PROFILE),
    (quality.passenger_row_loss, sql.ROW_LOSS),
    (quality.passenger_complete_rows, sql.COMPLETE_ROWS),
    (features.passenger_one_hot, sql.ONE_HOT),
    (features.passenger_ticket_index, sql.TICKET_INDEX),
    (intake.passenger_request_table, sql.REQUEST_TABLE),
    (intake.passenger_export_ingest_stream, sql.LOADED_EXPORT),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_survival_job_uses_only_complete_rows(tables):
    model, test = fit_reference_survival_model(tables, *UNUSED_COLUMNS)
    assert_confusion_matches(model, test, tables.run(survival.passenger_survival_job))


def test_survival_job_row_counts_reconcile_with_input(small_tables):
    result = survival.evaluate_survival(small_tables.frame("passengers"))
    train, test = split_complete_rows(small_tables, "survived", *UNUSED_COLUMNS)
    n_dropped = len(small_tables.rows("passengers")) - len(train) - len(test)
    expected = [("dropped", n_dropped), ("trained", len(train)), ("tested", len(test))]
    assert_same_rows(result.tables["row_counts"], expected)
    assert result.tables["preview"].count() == 5
    assert result.tables["input_schema"].count() == 12


def test_streaming_confusion_matrix_covers_full_holdout_set(tables):
    model, test = fit_reference_survival_model(tables)
    assert_confusion_matches(
        model, test, tables.run(survival.passenger_confusion_stream)
    )


def test_holdout_probabilities_match_maximum_likelihood_fit(tables):
    model, test = fit_reference_survival_model(tables)
    scoreable = index_by_key(model.known(test), "passenger_id")
    scores = tables.run(survival.passenger_holdout_probabilities)
    assert all(
        row["label"] == scoreable[row["passenger_id"]]["survived"] for row in scores
    )
    assert_binary_scores(scores, "passenger_id", model, scoreable, mean_error=1e-8)


def test_request_stream_emits_one_response_per_request(tables):
    model, _ = fit_reference_survival_model(tables, *UNUSED_COLUMNS)
    lines = request_lines(tables, "passenger")
    parsed = {
        k: brute_force.parse_request(line, PASSENGER_REQUEST_SCHEMA.types)
        for k, line in lines.items()
    }
    scoreable = {
        key: row for key, row in parsed.items() if row and model.design.knows(row)
    }
    responses = tables.run(survival.passenger_request_stream)
    expected = dict.fromkeys(lines, "bad_input") | dict.fromkeys(scoreable, "scored")
    assert statuses_by_key(responses) == expected
    assert_binary_scores(responses, "request_id", model, scoreable, mean_error=1e-8)


def test_multinomial_probabilities_match_reference_model(tables):
    model, scoreable = fit_reference_class_model(tables)
    actual = check_class_probabilities(
        tables.run(travel.passenger_class_multinomial), scoreable
    )
    assert np.abs(actual - model.probabilities(scoreable)).mean(axis=0).max() < 1e-4


def test_perceptron_beats_majority_class_baseline(tables):
    _, scoreable = fit_reference_class_model(tables)
    actual = check_class_probabilities(
        tables.run(travel.passenger_class_perceptron), scoreable
    )
    labels = brute_force.to_vector(scoreable, "pclass")
    assert (actual.argmax(axis=1) + 1 == labels).mean() >= (labels == 3).mean() + 0.1


def test_perceptron_is_robust_to_training_fare_outliers(medium_tables, folder):
    _, scoreable = fit_reference_class_model(medium_tables)
    outlier_ids = [
        row["passenger_id"] for row in split_complete_rows(medium_tables)[0][:3]
    ]
    fare_expr = F.when(F.col("passenger_id").isin(outlier_ids), 1e6).otherwise(
        F.col("fare")
    )
    passengers_df = medium_tables.frame("passengers").withColumn("fare", fare_expr)
    passengers_df.write.parquet(f"{folder}/passengers.parquet")
    scores = Tables(medium_tables.spark, folder).run(travel.passenger_class_perceptron)
    predictions = check_class_probabilities(scores, scoreable).argmax(axis=1) + 1
    labels = brute_force.to_vector(scoreable, "pclass")
    assert (predictions == labels).mean() >= (labels == 3).mean() + 0.1


def test_wide_regression_includes_cabin_terms_and_matches_reference_model(tables):
    train, test = split_complete_rows(tables, "cabin")
    design = brute_force.DesignMatrix(
        train, ["cabin", "pclass", *CATEGORICAL_FEATURES], NUMERIC_FEATURES[:-1]
    )
    x = design(train)[:, :-1]
    fares = brute_force.to_vector(train, "fare")
    reference_model = brute_force.ElasticNet(x, fares, 0.1, True, 0.5)
    scoreable = list(filter(design.knows, test))
    rmse = (
        reference_model.rmse(
            design(scoreable)[:, :-1], brute_force.to_vector(scoreable, "fare")
        )
        if scoreable
        else None
    )
    terms = zip(
        design.terms, [*reference_model.coefficients, reference_model.intercept]
    )
    expected = [
        (*term, reference_model.objective, len(scoreable), rmse) for term in terms
    ]
    assert_same_rows(tables.run(travel.passenger_wide_regression_job), expected, 1e-4)


def test_fare_regression_reports_train_and_test_metrics(tables):
    train, test = split_complete_rows(tables)
    model = brute_force.LeastSquares(
        train, "fare", NUMERIC_FEATURES[:-1], ["pclass", *CATEGORICAL_FEATURES]
    )
    expected = []
    for split, rows in (
        ("train", train),
        ("test", list(filter(model.design.knows, test))),
    ):
        mae, mse, rmse = brute_force.errors(model.residuals(rows))
        r2 = 1 - mse / brute_force.to_vector(rows, "fare").var()
        expected.append((split, len(rows), mae, mse, rmse, r2))
    assert_same_rows(tables.run(travel.passenger_fare_regression), expected)
