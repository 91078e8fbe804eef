"""Linear regression of median home value per tract, with error analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.elastic_net import create_linear_fitter
from tabfit.models.problem import Problem
from tabfit.models.regression import LeastSquares, Regressor, fit_linear
from tabfit.models.tuning import DEFAULT_GRID, tune_elastic_net
from tabfit.operators.evaluation import regression_metrics
from tabfit.operators.frames import top_n_rows
from tabfit.operators.profiling import numeric_profile
from tabfit.operators.sparse import to_sparse_examples
from tabfit.operators.splits import FIT_VALIDATION_TEST
from tabfit.plans.catalog import HOUSING_TRACTS
from tabfit.plans.holdout import regress_holdout
from tabfit.plans.housing.problem import FEATURES, HOME_VALUE_PROBLEM
from tabfit.plans.results import JobResult
from tabfit.tables.bounded import create_local_df


def fit_valuation_model(
    tracts: DataFrame, problem: Problem = HOME_VALUE_PROBLEM
) -> Regressor:
    """Standardize the features and fit the valuation model, both on the training set only."""
    return fit_linear(problem.train(tracts), problem.features)


def evaluate_valuation(
    tracts: DataFrame, problem: Problem = HOME_VALUE_PROBLEM
) -> JobResult:
    """Profile the raw tracts, fit the valuation model, and report its test metrics."""
    return regress_holdout(tracts, problem).with_tables(
        profile=numeric_profile(tracts.drop(problem.key)),
        preview=top_n_rows(problem.rows(tracts), 20, [problem.key], "row_no"),
    )


def housing_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation model's MAE, MSE and RMSE on the test set."""
    return evaluate_valuation(HOUSING_TRACTS.table(spark, data_dir)).tables["errors"]


def housing_scaled_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation model's coefficients, per unit and per standard deviation."""
    model = fit_valuation_model(HOUSING_TRACTS.table(spark, data_dir))
    scaled_coefficients = model.coefficients(scaled=True)
    return create_local_df(
        spark,
        (
            (term, value, scaled_coefficients[term])
            for term, value in model.coefficients().items()
        ),
        "term string, coefficient double, scaled_coefficient double",
    )


def housing_errors_by_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics grouped by highway accessibility (``rad``)."""
    train, test = HOME_VALUE_PROBLEM.train_test(HOUSING_TRACTS.table(spark, data_dir))
    return regression_metrics(
        fit_linear(train, FEATURES).predict(test), by=["rad"]
    ).drop("r2")


def housing_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for models fitted on four principal components and on all features."""
    train, test = HOME_VALUE_PROBLEM.train_test(HOUSING_TRACTS.table(spark, data_dir))
    least_squares = LeastSquares(train, FEATURES)
    predictions = [
        least_squares.on_components(4).prediction().alias("components"),
        least_squares.on_standardized_features().prediction().alias("all"),
    ]
    scored = test.unpivot("label", predictions, "feature_set", "prediction")
    metrics = regression_metrics(scored, by=["feature_set"])
    return metrics.select("feature_set", F.col("n").alias("n_test"), "mae", "rmse")


def housing_tuned_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best grid search parameters, their validation RMSE, and test RMSE after refitting."""
    tracts = HOME_VALUE_PROBLEM.split(
        HOUSING_TRACTS.table(spark, data_dir), FIT_VALIDATION_TEST
    )
    fitter = create_linear_fitter(
        to_sparse_examples(tracts, FEATURES.numeric), len(FEATURES.numeric)
    )
    validation, model = tune_elastic_net(fitter, DEFAULT_GRID)
    n_test, (test_rmse,) = fitter.errors([model], "test")
    return create_local_df(
        spark,
        [(*validation.best, validation.rmse[validation.best], n_test, test_rmse)],
        "reg_param double, fit_intercept boolean, elastic_net double, validation_rmse double, "
        "n_test bigint, test_rmse double",
    )
