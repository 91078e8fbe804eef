import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import numeric_array
from tabfit.models.components import PrincipalComponents
from tabfit.models.elastic_net import fit_elastic_net
from tabfit.models.linear_fit import MAX_ONE_PASS_FEATURES, Setting
from tabfit.models.regression import LeastSquares, fit_linear
from tabfit.models.store import load_model, save_model
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.evaluation import regression_metrics
from tabfit.operators.moments import compute_sparse_moments
from tabfit.operators.sparse import to_sparse_examples
from tabfit.tables.bounded import create_local_df
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_NAMES = ("a", "b", "c", "constant")
FEATURES = FeatureColumns(numeric=FEATURE_NAMES)

_rng = np.random.default_rng(1)
X = np.column_stack(
    [_rng.normal([5, 0, -200], [1, 0.01, 50], (400, 3)), np.full(400, 0.1)]
)
Y = X[:, :2] @ [2, -100] + 3 + _rng.normal(size=400)


def table(spark: SparkSession, x: np.ndarray = X, y: np.ndarray = Y) -> DataFrame:
    rows = [
        (row_id, *values, label) for row_id, (values, label) in enumerate(zip(x, y))
    ]
    schema = "no int, a double, b double, c double, constant double, label double"
    split_expr = "CASE WHEN no < 250 THEN 'fit' WHEN no < 350 THEN 'validation' ELSE 'test' END AS split"
    return to_sparse_examples(
        create_local_df(spark, rows, schema).selectExpr("*", split_expr), FEATURE_NAMES
    )


def test_constant_feature_has_zero_coefficient(spark):
    *slopes, intercept = np.linalg.lstsq(np.column_stack([X[:, :3], np.ones(400)]), Y)[
        0
    ]
    coefficients = fit_linear(table(spark), FEATURES).coefficients()
    assert list(coefficients.values()) == pytest.approx(
        [*slopes, 0, intercept], rel=1e-6
    )


def test_collinear_feature_does_not_change_predictions(spark):
    df = table(spark).withColumn("twin", 2 * F.col("a"))
    baseline, collinear = (
        fit_linear(df, FeatureColumns(numeric=n)) for n in (("a",), ("a", "twin"))
    )
    assert_same_rows(collinear.predict(df), baseline.predict(df), tolerance=1e-6)


def test_pca_regression_coefficients_use_original_feature_units(spark):
    model = LeastSquares(table(spark), FEATURES).on_components(2)
    *slopes, intercept = model.coefficients().values()
    predictions_df = model.predict(table(spark)).select("no", "prediction")
    assert_same_rows(predictions_df, enumerate(X @ slopes + intercept))


def test_r2_is_null_for_constant_label(spark):
    df = table(spark, y=np.full(400, 0.1))
    model = fit_linear(df, FeatureColumns(numeric=("a",)))
    assert model.r2 is None
    assert regression_metrics(model.predict(df)).first().r2 is None


def test_single_row_fits_intercept_only_and_empty_input_raises(spark):
    model = fit_linear(table(spark).filter("no = 0"), FEATURES)
    assert [*model.weights, model.intercept, model.mse] == [0, 0, 0, 0, Y[0], 0]
    with pytest.raises(ValueError, match="no complete training rows"):
        fit_linear(table(spark).filter("no < 0"), FEATURES)


def test_large_label_leaked_as_feature_gives_perfect_fit(spark):
    df = table(spark, y=Y * 1e9).withColumn("leak", F.col("label"))
    model = fit_linear(df, FeatureColumns(numeric=(*FEATURE_NAMES, "leak")))
    assert (model.coefficients()["leak"], model.r2) == (pytest.approx(1), 1)
    assert model.rmse <= 4 * np.spacing(Y.mean() * 1e9)


def test_components_beyond_feature_rank_do_not_change_coefficients(spark):
    df = table(spark).withColumn("twin", F.col("a") / 3 + F.col("b"))
    least_squares = LeastSquares(df, FeatureColumns(numeric=("a", "b", "twin")))
    at_rank = least_squares.on_components(2)
    above_rank = least_squares.on_components(3)
    assert above_rank.coefficients() == pytest.approx(at_rank.coefficients())


@pytest.mark.parametrize("n_groups", [7, MAX_ONE_PASS_FEATURES + 10])
def test_predicts_category_means_at_any_cardinality(spark, n_groups):
    df = spark.range(2 * n_groups, numPartitions=1).selectExpr(
        "id DIV 2 AS group", "double(id) AS label"
    )
    model = fit_linear(df, FeatureColumns(categorical=("group",)))
    assert (model.n_train, model.mse) == (2 * n_groups, pytest.approx(0.25))
    predictions_df = model.predict(df).select("group", "prediction").distinct()
    assert_same_rows(
        predictions_df, [(g, 2 * g + 0.5) for g in range(n_groups)], tolerance=1e-6
    )


def test_regression_model_save_load_round_trip(spark, folder):
    model = fit_linear(
        table(spark).withColumnRenamed("split", "kind"),
        FeatureColumns(("kind",), FEATURE_NAMES),
    )
    save_model(spark, model, folder)
    assert load_model(spark, folder) == model


def test_metrics_are_null_for_empty_input(spark):
    empty_df = table(spark).limit(0).withColumn("prediction", F.lit(0.0))
    assert_same_rows(regression_metrics(empty_df), [(0, *[None] * 5)])


def test_pca_is_scale_invariant_and_ignores_constant_features(spark, folder):
    rescaled_df = table(spark, X * [1000, 1, 0.001, 7])
    values = numeric_array(FEATURE_NAMES)
    save_model(
        spark, PrincipalComponents.fit(rescaled_df, values, width=4, k=2), folder
    )
    pca = load_model(spark, folder)
    expected = brute_force.Components(X, 2)
    scores_df = pca.project(rescaled_df, values).select("no", "pc1", "pc2")
    assert_same_rows(
        scores_df, [(row_id, *row) for row_id, row in enumerate(expected.project(X))]
    )
    assert_same_rows(
        pca.variance(spark).select("eigenvalue"), zip(expected.eigenvalues[:2])
    )


def test_merged_moments_are_accurate_with_large_offset(spark):
    x = X + [1e9, 0, 0, 0]
    by_split = compute_sparse_moments(table(spark, x).repartition(5), 4, "split")
    merged = by_split["fit"] + by_split["validation"] + by_split["test"]
    data = np.column_stack([x, Y])
    assert merged.n == 400
    assert merged.mean == pytest.approx(data.mean(axis=0))
    assert merged.covariance == pytest.approx(
        np.cov(data, rowvar=False, ddof=0), abs=1e-6
    )
    assert merged.covariance[3, 3] == 0


def test_outlier_does_not_affect_moments_of_other_groups(spark):
    x = np.vstack([[1e15] * 4, X[1:]])
    df = table(spark, x).withColumn("part", F.expr("if(no = 0, 'outlier', 'rest')"))
    inlier_moments = compute_sparse_moments(df.coalesce(1), 4, "part")["rest"]
    assert inlier_moments.deviations[:4] == pytest.approx(X[1:].std(axis=0, ddof=1))


@pytest.mark.parametrize("fit_intercept", [True, False])
def test_lasso_converges_on_nearly_collinear_features(spark, fit_intercept):
    x = np.column_stack(
        [X[:, 0] + 1000, X[:, 0] + 1e-4 * X[:, 2] + 2000, X[:, 0], X[:, 3]]
    )
    regularization = Setting(0.01, fit_intercept, 1.0)
    fit = fit_elastic_net(table(spark, x), 4, regularization)
    residuals = Y - x @ fit.coefficients - fit.intercept
    neg_gradient = (x[:, :3] / x[:, :3].std(axis=0)).T @ residuals / len(Y)
    active = fit.coefficients[:3] != 0
    assert neg_gradient[active] == pytest.approx(
        0.01 * np.sign(fit.coefficients[:3][active]), abs=1e-6
    )
    assert np.abs(neg_gradient).max() <= 0.01 + 1e-6 and fit.coefficients[3] == 0


def test_elastic_net_fits_intercept_only_for_constant_label(spark):
    fit = fit_elastic_net(table(spark, y=np.full(400, 0.1)), 4, Setting(0.1, True, 0.5))
    assert [*fit.coefficients, fit.intercept, fit.objective] == pytest.approx(
        [0, 0, 0, 0, 0.1, 0]
    )
