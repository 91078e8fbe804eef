"""Loading, profiling and scaling sparse examples, and tuning an elastic net on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import array_literal
from tabfit.models.base import SCORED
from tabfit.models.elastic_net import fit_elastic_net, create_linear_fitter
from tabfit.models.linear_fit import LinearFit, Setting
from tabfit.models.sparse import SparseRegressor
from tabfit.models.store import load_model, save_model
from tabfit.models.tuning import DEFAULT_GRID, tune_elastic_net, tune_on_random_split
from tabfit.operators.sparse import (
    compact_feature_indices,
    count_features,
    profile_features,
    standardize,
    with_vectors,
)
from tabfit.operators.splits import FIT_VALIDATION_TEST, part, with_hash_split
from tabfit.plans.catalog import SPARSE_LINES
from tabfit.plans.results import JobResult
from tabfit.sources.forms import BAD_INPUT
from tabfit.sources.quarantine import Screened
from tabfit.sources.sparse import parse_sparse_lines
from tabfit.tables.bounded import create_local_df
from tabfit.tables.workspace import materialize, new_run_path


def tune_on_lines(
    lines: DataFrame, output_dir: str, param_grid: Sequence[Setting] = DEFAULT_GRID
) -> JobResult:
    """Select hyperparameters on the validation split, refit, and score the 10% test split.

    The text is parsed once into the ``examples`` table under ``output_dir``, which also holds the
    quarantined lines. The returned model is refitted with the best hyperparameters.
    """
    stored = parse_sparse_lines(lines).store(f"{output_dir}/examples")
    n_features = count_features(stored.accepted)
    vectors = with_vectors(_with_nested_split(stored.accepted), n_features)
    examples, vector_size, index_mapping = compact_feature_indices(
        vectors, n_features, "line_id"
    )
    validation, model = tune_elastic_net(
        create_linear_fitter(examples, vector_size), param_grid
    )
    scored = part(examples, "test").withColumn("prediction", model.prediction())
    columns = ["line_id", "features", "label", "prediction", *validation.best.columns()]
    return JobResult(
        {
            "scored": scored.select(columns),
            "validation": validation.table(lines.sparkSession),
            "coefficients": _coefficient_table(model, index_mapping),
            "quarantine": stored.quarantined,
        },
        SparseRegressor.of_fit(model, validation.best, n_features, index_mapping),
    )


def score_lines(lines: DataFrame, model_dir: str, scores_dir: str) -> Screened:
    """Score sparse lines with a saved model, overwriting the scores table.

    The label may be any token, and lines may have fewer or more features than the model. Lines
    that are otherwise malformed get ``status`` ``bad_input`` and are quarantined with a reason.
    """
    model = load_model(lines.sparkSession, model_dir)
    scored = model.score(parse_sparse_lines(lines, labelled=False).lines, "line_id")
    status = F.when(F.isnull("reason"), SCORED).otherwise(BAD_INPUT).alias("status")
    scores = scored.drop("feature_indices", "feature_values")
    return Screened(scores.select("*", status, *model.setting.columns())).store(
        scores_dir
    )


def sparse_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grid search and return the best model's test predictions and hyperparameters."""
    result = tune_on_lines(
        SPARSE_LINES.table(spark, data_dir), new_run_path(spark, "sparse-tuning")
    )
    return result.tables["scored"].drop("features")


def sparse_stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and reload a model; return each line's prediction with the hyperparameters."""
    lines = SPARSE_LINES.table(spark, data_dir)
    run_dir = new_run_path(spark, "sparse-scores")
    save_model(spark, tune_on_lines(lines, run_dir).model, f"{run_dir}/model")
    scores = score_lines(lines, f"{run_dir}/model", f"{run_dir}/scores")
    return scores.lines.select("line_id", "status", "prediction", *Setting._fields)


def sparse_grid_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for each of the twelve grid points, flagging the best."""
    result = tune_on_lines(
        SPARSE_LINES.table(spark, data_dir), new_run_path(spark, "sparse-grid")
    )
    return result.tables["validation"]


def sparse_random_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twelve grid points on a random 20% of the tuning data, as a cross-check."""
    stored = _materialize_examples(spark, data_dir)
    examples, vector_size, _ = compact_feature_indices(
        stored, count_features(stored), "line_id"
    )
    tuning_df = part(_with_nested_split(examples), "fit", "validation")
    vectors = materialize(
        with_vectors(tuning_df, vector_size).select("label", "features"), "vectors"
    )
    validation, _ = tune_on_random_split(vectors, DEFAULT_GRID)
    return validation.table(spark)


def sparse_elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on all examples; return coefficients by input index, intercept at 0."""
    stored = _materialize_examples(spark, data_dir)
    examples, vector_size, index_mapping = compact_feature_indices(
        stored, count_features(stored), "line_id"
    )
    model = fit_elastic_net(
        examples, vector_size, Setting(reg_param=0.1, elastic_net=0.5)
    )
    return _coefficient_table(model, index_mapping).withColumn(
        "objective", F.lit(model.objective)
    )


def sparse_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines as labels and sparse vectors of the same size."""
    examples = _materialize_examples(spark, data_dir)
    n_features = F.lit(count_features(examples)).alias("n_features")
    return examples.select(
        "line_id", "label", n_features, "feature_indices", "feature_values"
    )


def sparse_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature of the valid lines to unit standard deviation, preserving sparsity."""
    return standardize(_materialize_examples(spark, data_dir), "line_id")


def sparse_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed feature's non-zero count, mean, stddev and range; absent values are 0."""
    profile = profile_features(
        parse_sparse_lines(SPARSE_LINES.table(spark, data_dir)).accepted
    )
    feature_no = (F.col("feature_index") + 1).alias("feature_no")
    return profile.select(feature_no, "*").drop("feature_index")


def sparse_nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and label statistics for the fit, validation and test splits, even if empty."""
    examples = parse_sparse_lines(SPARSE_LINES.table(spark, data_dir)).accepted
    labels = _with_nested_split(examples).select("split", "label")
    split_placeholders = create_local_df(
        spark, ((name, None) for name in FIT_VALIDATION_TEST), labels.schema
    )
    return (
        labels.union(split_placeholders)
        .groupBy("split")
        .agg(
            F.count("label").alias("n"),
            F.avg("label").alias("label_mean"),
            F.stddev_samp("label").alias("label_stddev"),
            F.min("label").alias("label_min"),
            F.max("label").alias("label_max"),
        )
    )


def _coefficient_table(model: LinearFit, index_mapping: DataFrame) -> DataFrame:
    """Return coefficients by their original 1-based ``feature_no``, with the intercept at 0."""
    schema = "feature_no int, coefficient double"
    intercept = create_local_df(
        index_mapping.sparkSession, [(0, model.intercept)], schema
    )
    coefficient = array_literal(model.coefficients)[F.col("slot")]
    return intercept.union(
        index_mapping.select(F.col("feature_index") + 1, coefficient)
    )


def _materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the lines once for multi-pass queries, quarantining malformed ones."""
    parsed = parse_sparse_lines(SPARSE_LINES.table(spark, data_dir))
    return parsed.store(new_run_path(spark, "sparse-examples")).accepted


def _with_nested_split(examples: DataFrame) -> DataFrame:
    return with_hash_split(examples, ["line_id"], FIT_VALIDATION_TEST)
