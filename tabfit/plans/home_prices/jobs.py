"""Linear regression of listing prices on five area features, with residual analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.problem import Problem
from tabfit.models.regression import fit_linear
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.evaluation import residual_percentiles, with_residual
from tabfit.operators.frames import describe_schema
from tabfit.plans.catalog import HOME_PRICES
from tabfit.plans.results import JobResult
from tabfit.streaming.monitoring import track_linear_fit
from tabfit.streaming.runs import StreamRun

# The features are every column between the id and the label.
PRICE_PROBLEM = Problem(
    "listing_id", "price", FeatureColumns(numeric=HOME_PRICES.value_columns[:-1])
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def evaluate_price_model(listings: DataFrame) -> JobResult:
    """Fit the price model on all valid listings, including duplicates, and compute residuals."""
    valid_df = PRICE_PROBLEM.rows(listings)
    model = fit_linear(valid_df, PRICE_PROBLEM.features)
    residuals = with_residual(model.predict(valid_df))
    row_status = F.when(PRICE_PROBLEM.qualifies(listings), "fitted").otherwise(
        "dropped"
    )
    tables = {
        "residuals": residuals.select("listing_id", "label", "prediction", "residual"),
        "input_schema": describe_schema(listings),
        "row_counts": listings.groupBy(row_status.alias("fate")).agg(
            F.count("*").alias("n")
        ),
    }
    return JobResult(tables, model)


def track_price_model(listings: DataFrame, run: StreamRun) -> DataFrame:
    """Publish updated price model coefficients after each micro-batch of listings."""
    return track_linear_fit(
        PRICE_PROBLEM.rows(listings), PRICE_PROBLEM.features.numeric, run
    )


def home_price_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual price, predicted price and residual for each valid listing."""
    return evaluate_price_model(HOME_PRICES.table(spark, data_dir)).tables["residuals"]


def home_price_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven approximate residual percentiles; the full table is too large to inspect."""
    return residual_percentiles(home_price_residuals_job(spark, data_dir), PERCENTILES)


def home_price_stream_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listings, refitting after each micro-batch, and return the final coefficients."""
    run = StreamRun.fresh(spark, "home-price-refit")
    return track_price_model(HOME_PRICES.stream(spark, data_dir), run)
