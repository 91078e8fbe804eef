import math

import numpy as np

from tabfit.plans.home_prices import jobs
from tests import brute_force
from tests.support import Tables, assert_same_rows, index_by_key

FEATURE_NAMES = jobs.PRICE_PROBLEM.features.numeric


def fit_reference_model(tables: Tables) -> tuple[brute_force.LeastSquares, list[dict]]:
    rows = brute_force.filter_complete(
        tables.rows("home_prices"), [*FEATURE_NAMES, "price"]
    )
    return brute_force.LeastSquares(rows, "price", FEATURE_NAMES), rows


def test_residuals_are_computed_for_all_complete_listings(tables):
    model, rows = fit_reference_model(tables)
    expected = [
        (row["listing_id"], row["price"], prediction, row["price"] - prediction)
        for row, prediction in zip(rows, model.predict(rows))
    ]
    assert_same_rows(tables.run(jobs.home_price_residuals_job), expected, 1e-5)


def test_job_reports_row_counts_and_input_schema(small_tables):
    n_fitted = len(fit_reference_model(small_tables)[1])
    n_total = len(small_tables.rows("home_prices"))
    reports = jobs.evaluate_price_model(small_tables.frame("home_prices")).tables
    assert_same_rows(
        reports["row_counts"], [("fitted", n_fitted), ("dropped", n_total - n_fitted)]
    )
    assert reports["input_schema"].first()[:3] == ("listing_id", 1, "bigint")


def test_percentiles_are_within_rank_error_bounds(tables):
    model, rows = fit_reference_model(tables)
    sorted_residuals = np.sort(model.residuals(rows))
    n = len(rows)
    percentiles = index_by_key(tables.run(jobs.home_price_residual_quantiles), "pct")
    assert sorted(percentiles) == [1, 5, 25, 50, 75, 95, 99]
    for pct, row in percentiles.items():
        rank_tolerance = n / 10_000 + 1
        min_rank = max(math.floor(pct * n / 100 - rank_tolerance), 1)
        max_rank = min(math.ceil(pct * n / 100 + rank_tolerance), n)
        assert row["n"] == n
        assert (
            sorted_residuals[min_rank - 1] - 1e-4
            <= row["residual"]
            <= sorted_residuals[max_rank - 1] + 1e-4
        )


def test_streaming_fit_matches_batch_fit(tables):
    model, rows = fit_reference_model(tables)
    rmse = brute_force.errors(model.residuals(rows))[2]
    expected = [
        (term, value, len(rows), rmse) for term, value in model.coefficients.items()
    ]
    assert_same_rows(tables.run(jobs.home_price_stream_refit), expected)
