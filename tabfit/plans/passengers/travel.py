"""Multiclass travel class prediction and fare regression for passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import array_literal
from tabfit.models.classification import probability_of
from tabfit.models.elastic_net import create_linear_fitter
from tabfit.models.linear_fit import Setting
from tabfit.models.logistic import fit_logistic
from tabfit.models.perceptron import SHALLOW_NETWORK, fit_perceptron
from tabfit.models.regression import fit_linear
from tabfit.operators.evaluation import regression_metrics
from tabfit.operators.splits import part
from tabfit.operators.wide_encoding import one_hot_encode_sparse
from tabfit.plans.catalog import PASSENGERS
from tabfit.plans.passengers.problems import (
    FARE_PROBLEM,
    FARE_BY_CABIN_PROBLEM,
    TRAVEL_CLASS_PROBLEM,
)
from tabfit.tables.bounded import create_local_df

CABIN_HYPERPARAMS = Setting(reg_param=0.1, elastic_net=0.5)


def regress_fares_on_cabins(
    passengers: DataFrame, hyperparams: Setting = CABIN_HYPERPARAMS
) -> DataFrame:
    """Fit a regularized fare model with one-hot encoded cabins; test on cabins seen in training.

    Return each term's coefficient along with the training objective and the test RMSE.
    """
    split_df = FARE_BY_CABIN_PROBLEM.split(passengers)
    encoded = one_hot_encode_sparse(
        split_df,
        part(split_df, "train"),
        FARE_BY_CABIN_PROBLEM.features,
        FARE_BY_CABIN_PROBLEM.key,
    )
    fitter = create_linear_fitter(encoded.examples, encoded.width)
    model = fitter.fit(hyperparams, "train")
    n_test, (test_rmse,) = fitter.errors([model], "test")

    schema = "term string, coefficient double"
    intercept = create_local_df(
        passengers.sparkSession, [("intercept", model.intercept)], schema
    )
    coefficients = encoded.terms.select(
        "term", array_literal(model.coefficients)[F.col("slot")]
    )
    return intercept.union(coefficients).withColumns(
        {
            "objective": F.lit(model.objective),
            "n_test": F.lit(n_test).cast("bigint"),
            "test_rmse": F.lit(test_rmse).cast("double"),
        }
    )


def passenger_class_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set travel class probabilities with multinomial logistic regression."""
    train, test = TRAVEL_CLASS_PROBLEM.train_test(PASSENGERS.table(spark, data_dir))
    model = fit_logistic(train, TRAVEL_CLASS_PROBLEM.features)
    return _class_probabilities(model.predict(test))


def passenger_class_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set travel class probabilities with a one-layer perceptron."""
    train, test = TRAVEL_CLASS_PROBLEM.train_test(PASSENGERS.table(spark, data_dir))
    model = fit_perceptron(
        train, TRAVEL_CLASS_PROBLEM.features, SHALLOW_NETWORK, standardize=True
    )
    return _class_probabilities(model.predict(test))


def passenger_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear fare model and return its metrics on the train and test splits."""
    passengers = FARE_PROBLEM.split(PASSENGERS.table(spark, data_dir))
    model = fit_linear(part(passengers, "train"), FARE_PROBLEM.features)
    return regression_metrics(model.predict(passengers), by=["split"]).drop(
        "mean_residual"
    )


def passenger_wide_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and metrics for a fare model with thousands of sparse cabin features."""
    return regress_fares_on_cabins(PASSENGERS.table(spark, data_dir))


def _class_probabilities(scored: DataFrame) -> DataFrame:
    probability_cols = [
        probability_of(label).alias(f"p{label}")
        for label in TRAVEL_CLASS_PROBLEM.classes
    ]
    return scored.select("passenger_id", "label", *probability_cols, "prediction")
