from functools import cache

import numpy as np
from pyspark.sql import functions as F

from tabfit.operators.splits import SEED
from tabfit.plans.sparse import jobs, sql
from tests import brute_force
from tests.plans.checks import PARAM_GRID, parametrize_queries
from tests.support import Tables, assert_same_rows, collect_records


class DenseExamples:
    """Valid sparse lines as a dense matrix, with one column per feature index in the input."""

    def __init__(self, tables: Tables):
        lines = tables.rows("sparse_lines")
        parsed = {
            row["line_id"]: brute_force.parse_sparse(row["raw_line"]) for row in lines
        }
        self.parsed = {
            line_id: example for line_id, example in parsed.items() if example
        }
        feature_maps = [values for _, values in self.parsed.values()]
        self.written = sorted(set().union(*feature_maps))
        self.ids = np.array(list(self.parsed))
        self.buckets = np.array(
            [brute_force.hash_bucket(line_id) for line_id in self.parsed]
        )
        self.x = np.array(
            [[values.get(idx, 0.0) for idx in self.written] for values in feature_maps]
        )
        self.y = np.array([label for label, _ in self.parsed.values()])

    def part(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        mask = (low <= self.buckets) & (self.buckets < high)
        return self.x[mask], self.y[mask]


load_dense_examples = cache(DenseExamples)


@cache
def validation_errors(tables: Tables) -> dict[tuple, float]:
    train = load_dense_examples(tables).part(0, 72)
    validation = load_dense_examples(tables).part(72, 90)
    return {
        params: brute_force.ElasticNet(*train, *params).rmse(*validation)
        for params in PARAM_GRID
    }


@parametrize_queries(
    (jobs.sparse_lines_load, sql.PARSED_LINES),
    (jobs.sparse_nested_split, sql.NESTED_SPLIT),
    (jobs.sparse_feature_profile, sql.FEATURE_PROFILE),
    (jobs.sparse_scaled_vectors, sql.SCALED_VECTORS),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_elastic_net_converges_to_reference_solution(tables):
    examples = load_dense_examples(tables)
    model = brute_force.ElasticNet(examples.x, examples.y, 0.1, True, 0.5)
    terms = zip([0, *examples.written], [model.intercept, *model.coefficients])
    expected = [(idx, value, model.objective) for idx, value in terms]
    assert_same_rows(tables.run(jobs.sparse_elastic_net_coefficients), expected, 1e-8)


def test_grid_search_reports_validation_rmse_for_each_param_set(tables):
    rmse = validation_errors(tables)
    expected = [
        (*params, error, error == min(rmse.values())) for params, error in rmse.items()
    ]
    assert_same_rows(tables.run(jobs.sparse_grid_validation), expected, 1e-8)


def test_tuning_job_scores_holdout_set_with_refitted_best_model(tables):
    examples = load_dense_examples(tables)
    rmse = validation_errors(tables)
    best_params = min(rmse, key=rmse.get)
    x, y = examples.part(90, 100)
    predictions = brute_force.ElasticNet(*examples.part(0, 90), *best_params).predict(x)
    expected = [
        (*row, *best_params)
        for row in zip(examples.ids[examples.buckets >= 90], y, predictions)
    ]
    assert_same_rows(tables.run(jobs.sparse_tuning_job), expected, 1e-8)


def test_tuning_job_outputs_vectors_and_quarantines_malformed_lines(
    small_tables, folder
):
    examples = load_dense_examples(small_tables)
    result = jobs.tune_on_lines(small_tables.frame("sparse_lines"), folder)
    for row in collect_records(result.tables["scored"]):
        vector = row["features"]
        assert vector.size == examples.written[-1]
        assert (
            dict(zip(vector.indices + 1, vector.values))
            == examples.parsed[row["line_id"]][1]
        )
    malformed = [
        (row["line_id"],)
        for row in small_tables.rows("sparse_lines")
        if row["line_id"] not in examples.parsed
        and row["raw_line"].strip()[:1] not in ("", "#")
    ]
    assert_same_rows(result.tables["quarantine"].select("line_id"), malformed)


def test_random_validation_matches_reference_fits_on_same_split(tables):
    x, y = load_dense_examples(tables).part(0, 90)
    random_values = (
        tables.spark.range(len(y), numPartitions=1).select(F.rand(SEED)).collect()
    )
    is_train = np.ravel(random_values) < 0.8
    rmse = {
        p: brute_force.ElasticNet(x[is_train], y[is_train], *p).rmse(
            x[~is_train], y[~is_train]
        )
        for p in PARAM_GRID
    }
    expected = [
        (*params, error, error == min(rmse.values())) for params, error in rmse.items()
    ]
    assert_same_rows(tables.run(jobs.sparse_random_validation), expected, 1e-4)


def test_saved_best_model_scores_lines_regardless_of_label(tables):
    examples = load_dense_examples(tables)
    rmse = validation_errors(tables)
    best_params = min(rmse, key=rmse.get)
    model = brute_force.ElasticNet(*examples.part(0, 90), *best_params)
    expected = []
    for row in tables.rows("sparse_lines"):
        label, _, pairs = row["raw_line"].strip(" ").partition(" ")
        if parsed := ":" not in label and brute_force.parse_sparse(f"0 {pairs}"):
            outcome = "scored", model.predict(
                [parsed[1].get(idx, 0.0) for idx in examples.written]
            )
        else:
            outcome = "bad_input", None
        if label[:1] not in ("", "#"):
            expected.append((row["line_id"], *outcome, *best_params))
    assert_same_rows(tables.run(jobs.sparse_stored_model_scores), expected, 1e-8)
