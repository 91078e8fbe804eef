import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabfit.models.answering import score_requests
from tabfit.models.classification import TrainingSet, probability_of
from tabfit.models.logistic import fit_logistic, newton_step
from tabfit.models.problem import Problem
from tabfit.operators.encoding import Encoder, FeatureColumns
from tabfit.operators.evaluation import confusion_matrix
from tabfit.sources.forms import RequestSchema
from tabfit.tables.bounded import create_local_df
from tests.support import assert_same_rows

FEATURES = FeatureColumns(categorical=("color", "shape"), numeric=("size",))
SCHEMA = "color string, shape string, size double"
EDGE_CASE_ROWS = [
    ("red", "box", 1.0),
    ("red", "cone", 1.0),
    ("pink", "cone", 1.0),
    (None, "box", 1.0),
    ("red", "box", math.inf),
]


@pytest.fixture(scope="module")
def toys(spark):
    """Return a synthetic dataset with labels 3 and 7, where larger sizes tend to have label 7."""
    rng = np.random.default_rng(0)
    sizes = rng.normal(size=300)
    rows = zip(
        rng.choice(["red", "", "blue"], 300, p=[0.6, 0.3, 0.1]),
        rng.choice(["box", "ball"], 300, p=[0.7, 0.3]),
        sizes,
        np.where(sizes + rng.normal(size=300) > 0, 7, 3),
    )
    return create_local_df(spark, rows, f"{SCHEMA}, label int")


@pytest.fixture(scope="module")
def model(toys):
    return fit_logistic(toys, FEATURES)


def test_encoder_keeps_empty_string_and_drops_rarest_category(toys):
    encoder = Encoder.fit(toys, FEATURES)
    assert [slot.term for slot in encoder.slots] == [
        "color=red",
        "color=",
        "shape=box",
        "size",
    ]
    row = encoder.transform(toys.filter("color = '' AND shape = 'ball'")).first()
    assert list(row.features.toArray()) == [0, 1, 0, row.size]


def test_single_category_encodes_to_empty_vector(toys):
    boxes_df = toys.filter("shape = 'box'")
    encoder = Encoder.fit(boxes_df, FeatureColumns(categorical=("shape",)))
    assert (
        encoder.transform(boxes_df).select(encoder.one_hot("shape")).first()[0].size
        == 0
    )


def test_all_categories_are_unseen_with_empty_training_set(toys):
    encoder = Encoder.fit(toys.limit(0), FEATURES)
    encoded_df = encoder.transform(toys)
    size, vector, unseen = encoded_df.select(
        "size", "features", encoder.unseen()
    ).first()
    assert (list(vector), unseen) == ([size], "color,shape")


def test_rejects_string_column_as_numeric_feature(toys):
    with pytest.raises(
        TypeError, match="Cannot assemble without encoding: color:string"
    ):
        Encoder.fit(toys, FeatureColumns(numeric=("size", "color")))


@pytest.mark.parametrize(
    ("numeric", "message"),
    [
        ((), "one or more"),
        (("a", "a"), "named once"),
        (("a", "Label"), "reserved names: Label"),
    ],
)
def test_rejects_empty_duplicate_or_reserved_feature_columns(numeric, message):
    with pytest.raises(ValueError, match=message):
        FeatureColumns(numeric=numeric)


def test_feature_names_can_contain_dots_and_spaces(toys, model):
    renamed_df = toys.toDF("toy.color", "the shape", "size.cm", "label")
    features = FeatureColumns(("toy.color", "the shape"), ("size.cm",))
    assert fit_logistic(renamed_df, features).weights == pytest.approx(model.weights)


def test_rejects_string_label(toys):
    with pytest.raises(TypeError, match="label: color:string"):
        Problem("size", "color", FeatureColumns(numeric=("size",))).rows(toys)


def test_rejects_empty_training_set(toys):
    with pytest.raises(ValueError, match="no complete training rows"):
        fit_logistic(toys.limit(0), FEATURES)


def test_fit_raises_when_not_converged(toys, model):
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(toys, FEATURES, max_iterations=model.iterations - 1)


def test_single_fit_leaves_caching_to_solver(toys):
    with TrainingSet(toys, FEATURES) as training_set:
        assert not training_set.rows.storageLevel.useMemory


def test_training_leaves_nothing_cached(spark, model):
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_scoring_reports_status_for_unscored_rows(spark, model):
    scored_df = model.score(create_local_df(spark, EDGE_CASE_ROWS, SCHEMA))
    has_prediction = F.col("prediction").isNotNull()
    assert scored_df.select("status", "unseen_features", has_prediction).collect() == [
        ("scored", "", True),
        ("unseen_category", "shape", False),
        ("unseen_category", "color,shape", False),
        ("incomplete", "color", False),
        ("incomplete", "", False),
    ]


def test_unseen_category_can_fall_back_to_rarest(spark, model):
    df = create_local_df(spark, [("pink", "cone", 1.0), ("blue", "ball", 1.0)], SCHEMA)
    unseen, rarest = (
        model.score(df, unseen_as_rarest=True).select("probabilities").collect()
    )
    assert unseen == rarest and unseen.probabilities


def test_predicts_original_labels_and_zero_probability_for_unknown_class(spark, model):
    df = create_local_df(spark, [("red", "box", -9.0), ("red", "box", 9.0)], SCHEMA)
    scored_df = model.predict(df).select(
        "prediction", probability_of(7), probability_of(5)
    )
    assert_same_rows(scored_df, [(3, 0.0, 0.0), (7, 1.0, 0.0)], tolerance=1e-3)


def test_single_class_model_always_predicts_that_class(toys):
    scored_df = fit_logistic(toys.filter("label = 7"), FEATURES).predict(toys)
    assert_same_rows(
        scored_df.select("prediction", probability_of(7)).distinct(), [(7, 1.0)]
    )


def test_scoring_error_lists_missing_columns(toys, model):
    with pytest.raises(ValueError, match="Missing columns: shape, size"):
        model.score(toys.select("color"))


def test_sql_scoring_matches_spark_ml(toys, model):
    with TrainingSet(toys, FEATURES, drop_rarest=False) as training_set:
        spark_ml_model = training_set.fit(LogisticRegression())
    actual_df, expected_df = (
        fitted.predict(toys).select(
            "size", "prediction", probability_of(3), probability_of(7)
        )
        for fitted in (model, spark_ml_model)
    )
    assert_same_rows(actual_df, expected_df, tolerance=1e-6)


def test_extreme_feature_values_produce_valid_probabilities(spark, model):
    df = create_local_df(
        spark, [("red", "box", -1.7e308), ("red", "box", 1.7e308)], SCHEMA
    )
    scored_df = model.predict(df).select("prediction", probability_of(7))
    assert_same_rows(scored_df, [(3, 0.0), (7, 1.0)])


def test_invalid_requests_report_rejection_reason(spark, model):
    field_types = {
        "size": "double",
        "color": "string",
        "shape": "string",
        "count": "int",
    }
    lines = ["9;red;box;1", "9;red;cone;1", "9;red;box;many", "9;red", None]
    requests_df = create_local_df(
        spark, enumerate(lines), "request_id long, raw_line string"
    )
    responses = score_requests(
        requests_df, RequestSchema("toy", field_types, "too_short"), model
    )
    assert_same_rows(
        responses.lines.select("request_id", "status", "prediction", "reason"),
        [
            (0, "scored", 7, None),
            (1, "bad_input", None, "unseen categories: shape"),
            (2, "bad_input", None, "invalid fields: count"),
            (3, "too_short", None, "missing fields: shape,count"),
            (4, "too_short", None, "missing fields: size,color,shape,count"),
        ],
    )


def test_rejects_request_schema_missing_model_features(toys, model):
    with pytest.raises(ValueError, match="Missing columns: color, shape"):
        score_requests(toys, RequestSchema("toy", {"size": "double"}), model)


def test_confusion_matrix_includes_class_seen_only_in_predictions(spark):
    df = create_local_df(
        spark, [(0, 0), (0, 0), (0, 2), (None, 0)], "label int, prediction int"
    )
    cells = [(0, 0, 2, 3), (0, 2, 1, 3), (2, 0, 0, 0), (2, 2, 0, 0)]
    assert_same_rows(confusion_matrix(df), [(*cell, 2 / 3) for cell in cells])
    assert_same_rows(confusion_matrix(df.limit(0), classes=[1]), [(1, 1, 0, 0, None)])


def test_newton_step_reduces_gradient_despite_outliers_and_nulls(spark, toys):
    edge_cases = [
        ("red", "box", 500.0, 7),
        ("red", "box", None, 3),
        ("red", "box", 1.0, None),
    ]
    train_df = toys.union(create_local_df(spark, edge_cases, toys.schema)).withColumn(
        "fixed", F.lit(2.0)
    )
    features = FeatureColumns(FEATURES.categorical, ("size", "fixed"))

    def max_abs_gradient(model):
        residual = (F.col("label") == 7).cast("double") - probability_of(7)
        moments = F.avg(residual), F.avg(residual * F.col("size"))
        return np.abs(model.predict(train_df).agg(*moments).first()).max()

    initial_model = fit_logistic(train_df, features)
    assert max_abs_gradient(newton_step(initial_model, train_df)) < min(
        1e-9, max_abs_gradient(initial_model) / 100
    )
