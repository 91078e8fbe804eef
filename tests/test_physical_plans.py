"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from tabfit.models.answering import score_requests
from tabfit.plans.bank.logistic import fit_subscription_model
from tabfit.plans.bank.problem import FULL_REQUEST_SCHEMA
from tabfit.plans.bank.samples import bank_keyed_split, bank_model_frame
from tabfit.plans.cells.jobs import cell_lines_load, cell_scaled_vectors
from tabfit.plans.findocs.jobs import findoc_first_rows, findoc_text_load
from tabfit.plans.home_prices.jobs import home_price_residuals_job
from tabfit.plans.housing.preparation import housing_random_split
from tests.support import physical_plan

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000
COLUMN_NAMES = ("x", "y")


@pytest.mark.parametrize(
    "query",
    [
        bank_keyed_split,
        housing_random_split,
        cell_lines_load,
        cell_scaled_vectors,
        findoc_text_load,
        home_price_residuals_job,
    ],
)
def test_row_wise_queries_use_single_scan_without_shuffle_or_udf(
    spark, small_tables, query
):
    plan = physical_plan(query(spark, small_tables.folder))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Sort|UDF|Python|Arrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    data_dir = small_tables.folder
    assert "PushedFilters: [IsNotNull(y)" in physical_plan(
        bank_model_frame(spark, data_dir)
    )
    assert "struct<contact_id:bigint>" in physical_plan(
        bank_keyed_split(spark, data_dir)
    )


def test_preview_avoids_global_sort(spark, small_tables):
    plan = physical_plan(findoc_first_rows(spark, small_tables.folder))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_scoring_codegen_for_widest_request_schema_stays_under_jit_limit(
    small_tables, capsys
):
    model = fit_subscription_model(small_tables.frame("bank_contacts"))
    score_requests(
        small_tables.frame("score_requests"), FULL_REQUEST_SCHEMA, model
    ).lines.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
