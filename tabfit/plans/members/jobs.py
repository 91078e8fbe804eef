"""Linear regression of members' yearly spending: training, diagnostics and batch scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.parsing import parse_as
from tabfit.functions.vectors import numeric_array
from tabfit.models.problem import Problem
from tabfit.models.regression import Regressor, fit_linear
from tabfit.models.store import load_model, save_model
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.evaluation import with_residual
from tabfit.operators.frames import top_n_rows, require_columns, describe_schema
from tabfit.plans.catalog import EXPORT_LINES, SHOP_MEMBERS, filter_export_lines
from tabfit.plans.results import JobResult
from tabfit.sources.exports import parse_by_name, parse_export
from tabfit.sources.quarantine import Screened
from tabfit.tables.bounded import create_local_df
from tabfit.tables.workspace import new_run_path

# The features are every column between the id and the label.
FEATURES = FeatureColumns(numeric=SHOP_MEMBERS.value_columns[:-1])
SPENDING_PROBLEM = Problem(
    key="member_id", label="yearly_amount_spent", features=FEATURES
)

# Column headers for the features and the label in export files.
FEATURE_HEADERS = (
    "Avg Session Length",
    "Time on App",
    "Time on Website",
    "Length of Membership",
)
LABEL_HEADER = "Yearly Amount Spent"
PREVIEW_ROWS = 20

# An RMSE below this threshold is floating-point noise from an exact fit.
EXACT_FIT_RMSE = 0.001


def with_label_as_feature(problem: Problem, allow_leakage: bool = False) -> Problem:
    """Copy the problem with its label added as a feature. Raises unless ``allow_leakage`` is set."""
    features = replace(
        problem.features, numeric=(*problem.features.numeric, problem.label)
    )
    return replace(problem, features=features, allow_leakage=allow_leakage)


def fit_spending_model(
    members: DataFrame, problem: Problem = SPENDING_PROBLEM
) -> Regressor:
    """Fit the yearly spending model on all valid member rows."""
    return fit_linear(problem.rows(members), problem.features)


def evaluate_spending_model(
    members: DataFrame, problem: Problem = SPENDING_PROBLEM
) -> JobResult:
    """Fit the spending model; report its coefficients, training metrics and residuals."""
    valid_df = problem.rows(members)
    model = fit_linear(valid_df, problem.features)
    metrics = (model.n_train, model.mse, model.rmse, model.r2)
    coefficients = create_local_df(
        members.sparkSession,
        ((term, value, *metrics) for term, value in model.coefficients().items()),
        "term string, coefficient double, n bigint, mse double, rmse double, r2 double",
    )
    residuals = with_residual(model.predict(valid_df))
    tables = {
        "coefficients": coefficients,
        "residuals": residuals.select(problem.key, "label", "prediction", "residual"),
    }
    assembled = model.encoder.transform(valid_df).select(
        problem.key, "label", "features"
    )
    return JobResult(tables | _build_previews(members, assembled, problem.key), model)


def assemble_member_exports(lines: DataFrame, output_dir: str) -> JobResult:
    """Assemble labelled feature vectors from member export files, resolving columns by name.

    The text is parsed once into the ``lines`` table under ``output_dir``. ``refused_files`` lists
    files with missing or duplicate columns, and ``quarantine`` holds all rejected lines.
    """
    parsed, rejected_files = parse_by_name(
        lines, dict.fromkeys([*FEATURE_HEADERS, LABEL_HEADER], "double")
    )
    stored = parsed.store(f"{output_dir}/lines")
    assembled = stored.accepted.select(
        "line_id",
        F.col(LABEL_HEADER).alias("label"),
        numeric_array(FEATURE_HEADERS).alias("features"),
    )
    tables = {
        "feature_rows": assembled,
        "refused_files": rejected_files,
        "quarantine": stored.quarantined,
    }
    return JobResult(tables | _build_previews(stored.accepted, assembled, "line_id"))


def score_member_exports(lines: DataFrame, model_dir: str, scores_dir: str) -> Screened:
    """Score member export files with a saved model, overwriting the scores table.

    Only the model's features must parse; lines with an invalid feature are quarantined. The label
    is optional, and an unparseable id becomes null. If a header does not list every feature in its
    expected position, the whole file is quarantined with the missing column names.
    """
    model = load_model(lines.sparkSession, model_dir)
    feature_names = model.encoder.features.names
    require_columns(SHOP_MEMBERS.types, feature_names)
    column_types = dict.fromkeys(SHOP_MEMBERS.types, "string") | SHOP_MEMBERS.types_of(
        feature_names
    )
    parsed = parse_export(lines, column_types, required=feature_names)
    scored = (
        model.score(parsed.lines)
        .withColumn("member_id", parse_as(F.col("member_id"), "bigint"))
        .drop(*SHOP_MEMBERS.value_columns, "status", "unseen_features")
    )
    return Screened(scored).blank_quarantined("prediction").store(scores_dir)


def member_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending model's coefficients, intercept and training metrics."""
    return evaluate_spending_model(SHOP_MEMBERS.table(spark, data_dir)).tables[
        "coefficients"
    ]


def member_spend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual spending, predicted spending and residual for each valid member row."""
    return evaluate_spending_model(SHOP_MEMBERS.table(spark, data_dir)).tables[
        "residuals"
    ]


def member_largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 members ranked by absolute residual."""
    order_by = [F.abs("residual").desc(), "member_id"]
    return top_n_rows(member_spend_residuals(spark, data_dir), 100, order_by, "rank_no")


def member_spend_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with and without label leakage, which gives a perfect but useless fit."""
    members = SHOP_MEMBERS.table(spark, data_dir)
    leaky_problem = with_label_as_feature(SPENDING_PROBLEM, allow_leakage=True)
    rows = []
    for feature_set, problem in (
        ("without_label", SPENDING_PROBLEM),
        ("with_label", leaky_problem),
    ):
        model = fit_spending_model(members, problem)
        rmse = 0.0 if model.rmse < EXACT_FIT_RMSE else model.rmse
        label_coefficient = model.coefficients().get(problem.label)
        rows.append((feature_set, model.n_train, label_coefficient, rmse, model.r2))
    return create_local_df(
        spark,
        rows,
        "feature_set string, n bigint, label_coefficient double, rmse double, r2 double",
    )


def member_export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the spending model, then score newly exported members."""
    run_dir = new_run_path(spark, "member-scores")
    save_model(
        spark,
        fit_spending_model(SHOP_MEMBERS.table(spark, data_dir)),
        f"{run_dir}/model",
    )
    lines = filter_export_lines(EXPORT_LINES.table(spark, data_dir), SHOP_MEMBERS)
    scores = score_member_exports(lines, f"{run_dir}/model", f"{run_dir}/scores")
    return scores.accepted.select("line_id", "member_id", "prediction")


def member_export_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported member's label and four features, regardless of column order."""
    lines = filter_export_lines(EXPORT_LINES.table(spark, data_dir), SHOP_MEMBERS)
    return assemble_member_exports(lines, new_run_path(spark, "member-rows")).tables[
        "feature_rows"
    ]


def _build_previews(
    input_df: DataFrame, assembled: DataFrame, key: str
) -> dict[str, DataFrame]:
    return {
        "input_schema": describe_schema(input_df),
        "input_preview": top_n_rows(input_df, 1, [key], "row_no"),
        "assembled_schema": describe_schema(assembled.drop(key)),
        "assembled_preview": top_n_rows(assembled, PREVIEW_ROWS, [key], "row_no"),
    }
