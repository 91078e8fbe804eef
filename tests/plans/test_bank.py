import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tabfit.plans.bank import features, intake, keyless, logistic, samples, sql
from tabfit.plans.bank.problem import (
    FEATURES,
    FULL_REQUEST_SCHEMA,
    SHORT_REQUEST_SCHEMA,
)
from tabfit.tables.versions import VersionedTable
from tests import brute_force
from tests.plans.checks import (
    assert_binary_scores,
    assert_confusion_matches,
    parametrize_queries,
    request_lines,
    statuses_by_key,
)
from tests.support import Tables, assert_same_rows, index_by_key


@cache
def calls(tables: Tables) -> list[dict]:
    complete_rows = brute_force.filter_complete(
        tables.rows("bank_contacts"), FEATURES.names
    )
    return [row for row in complete_rows if row["y"] in (0, 1)]


@cache
def train_test(tables: Tables) -> tuple[list[dict], list[dict]]:
    return brute_force.train_test(calls(tables), "contact_id")


@cache
def exact_model(tables: Tables) -> brute_force.Logistic:
    return brute_force.Logistic(
        train_test(tables)[0], "y", FEATURES.categorical, FEATURES.numeric
    )


def scoreable_test_rows(tables: Tables) -> list[dict]:
    return exact_model(tables).known(train_test(tables)[1])


def parse_full_requests(tables: Tables) -> tuple[dict[int, str], dict[int, dict]]:
    """Return each request's expected status and the parsed fields of scoreable requests."""
    statuses, scoreable = {}, {}
    for request_id, line in request_lines(tables, "bank").items():
        fields = brute_force.parse_request(line, FULL_REQUEST_SCHEMA.types)
        if line is None or len(line.split(";")) < 16:
            statuses[request_id] = "missing_fields"
        elif fields and exact_model(tables).design.knows(fields):
            statuses[request_id], scoreable[request_id] = "scored", fields
        else:
            statuses[request_id] = "bad_input"
    return statuses, scoreable


@parametrize_queries(
    (samples.bank_model_frame, sql.MODEL_FRAME),
    (samples.bank_keyed_split, sql.KEYED_SPLIT),
    (features.bank_category_index, sql.CATEGORY_INDEX),
    (features.bank_unseen_categories, sql.UNSEEN_CATEGORIES),
    (features.bank_feature_layout, sql.FEATURE_LAYOUT),
    (features.bank_feature_vectors, sql.FEATURE_VECTORS),
    (logistic.bank_baseline_confusion, sql.BASELINE_CONFUSION),
    (intake.bank_profile_stream, sql.INTEGER_PROFILE),
    (intake.bank_export_load, sql.LOADED_EXPORT),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_balanced_sample_fills_quota_per_stratum(tables):
    sample = tables.run(samples.bank_balanced_sample)
    for split, rows, quota in zip(("train", "test"), train_test(tables), (1000, 2000)):
        split_sample = sorted(
            (r for r in sample if r["split"] == split), key=lambda r: r["shuffle_no"]
        )
        assert [row["shuffle_no"] for row in split_sample] == list(
            range(1, len(split_sample) + 1)
        )
        for label in (0, 1):
            available_ids = Counter(
                row["contact_id"] for row in rows if row["y"] == label
            )
            sampled_rows = [row for row in split_sample if row["label"] == label]
            sample_size = min(quota, available_ids.total())
            assert sorted(row["draw_no"] for row in sampled_rows) == list(
                range(1, sample_size + 1)
            )
            assert Counter(row["contact_id"] for row in sampled_rows) <= available_ids
            mean_position = np.mean([row["shuffle_no"] for row in sampled_rows]) / len(
                split_sample
            )
            assert abs(mean_position - 0.5) < 1.5 / math.sqrt(sample_size)


def test_downsample_keeps_minority_class_and_roughly_balances_classes(tables):
    sample = tables.run(samples.bank_balanced_downsample)
    source_ids = {
        y: Counter(r["contact_id"] for r in calls(tables) if r["y"] == y)
        for y in (0, 1)
    }
    sampled_ids = {
        y: Counter(r["contact_id"] for r in sample if r["label"] == y) for y in (0, 1)
    }
    n_minority = source_ids[1].total()
    assert sampled_ids[1] == source_ids[1] and sampled_ids[0] <= source_ids[0]
    assert abs(sampled_ids[0].total() - n_minority) <= 5 * math.sqrt(n_minority)
    median_id = np.median(list(source_ids[0].elements()))
    n_below_median = sum(
        contact_id < median_id for contact_id in sampled_ids[0].elements()
    )
    assert abs(n_below_median - sampled_ids[0].total() / 2) <= 3 * math.sqrt(n_minority)


def test_logistic_job_confusion_matrix_matches_reference_model(tables):
    cells = tables.run(logistic.bank_logistic_job)
    assert_confusion_matches(exact_model(tables), train_test(tables)[1], cells)


def test_coefficients_minimize_log_loss_and_match_reported_loss(tables):
    train = train_test(tables)[0]
    model = exact_model(tables)
    terms = index_by_key(tables.run(logistic.bank_logistic_coefficients), "term")
    assert sorted(terms) == sorted(model.design.terms)
    log_odds = model.design(train) @ [
        terms[term]["coefficient"] for term in model.design.terms
    ]
    loss = np.mean(
        np.logaddexp(0, log_odds) - brute_force.to_vector(train, "y") * log_odds
    )
    assert all(
        row["log_loss"] == pytest.approx(loss, rel=1e-9) for row in terms.values()
    )
    assert loss == pytest.approx(model.loss, rel=1e-4)


def test_branch_accuracy_counts_every_scored_contact(tables):
    scoreable = scoreable_test_rows(tables)
    correct_mask = exact_model(tables).predict(scoreable) == brute_force.to_vector(
        scoreable, "y"
    )
    branches = index_by_key(tables.run(logistic.bank_branch_accuracy), "branch_id")
    assert {b: row["n"] for b, row in branches.items()} == Counter(
        r["branch_id"] for r in scoreable
    )
    positive_counts = Counter(row["branch_id"] for row in scoreable if row["y"] == 1)
    correct_counts = Counter(
        row["branch_id"]
        for row, is_correct in zip(scoreable, correct_mask)
        if is_correct
    )
    differences = [
        abs(row["n_correct"] - correct_counts[branch])
        for branch, row in branches.items()
    ]
    assert sum(differences) <= 2 + len(scoreable) / 2000
    for branch, row in branches.items():
        assert row["n_positive"] == positive_counts[branch]
        assert row["accuracy"] == pytest.approx(row["n_correct"] / row["n"])


def test_balanced_training_meets_minimum_recall_for_both_classes(tables):
    metrics_by_label = index_by_key(
        tables.run(logistic.bank_balanced_logistic), "label"
    )
    train_counts, test_counts = (
        Counter(row["y"] for row in split) for split in train_test(tables)
    )
    assert metrics_by_label.keys() == {0, 1}
    for label, row in metrics_by_label.items():
        assert (row["n_train"], row["n_test"]) == (
            min(1000, train_counts[label]),
            min(2000, test_counts[label]),
        )
        assert row["recall"] == pytest.approx(row["n_correct"] / row["n_test"])
        if min(train_counts.values()) >= 1000:
            assert row["recall"] >= 0.65


def test_open_contacts_get_a_score_or_rejection_status(tables):
    model = brute_force.Logistic(
        calls(tables), "y", FEATURES.categorical, FEATURES.numeric
    )
    open_contacts = {
        r["contact_id"]: r for r in tables.rows("bank_contacts") if r["y"] is None
    }
    complete = {
        k: r
        for k, r in open_contacts.items()
        if brute_force.is_complete(r, FEATURES.names)
    }
    scoreable = {key: row for key, row in complete.items() if model.design.knows(row)}
    scores = tables.run(logistic.bank_open_contact_scores)
    assert statuses_by_key(scores, "contact_id") == (
        dict.fromkeys(open_contacts, "incomplete")
        | dict.fromkeys(complete, "unseen_category")
        | dict.fromkeys(scoreable, "scored")
    )
    assert_binary_scores(scores, "contact_id", model, scoreable, mean_error=5e-4)


def test_request_stream_emits_one_response_per_request(tables):
    expected_statuses, scoreable = parse_full_requests(tables)
    responses = tables.run(logistic.bank_request_stream)
    assert statuses_by_key(responses) == expected_statuses
    assert_binary_scores(
        responses, "request_id", exact_model(tables), scoreable, mean_error=5e-4
    )


def test_short_requests_are_scored_with_four_feature_model(tables):
    train, _ = train_test(tables)
    model = brute_force.Logistic(train, "y", ["job", "education", "marital"], ["age"])
    short_requests = {
        request_id: brute_force.parse_request(line, SHORT_REQUEST_SCHEMA.types)
        for request_id, line in request_lines(tables, "bank").items()
        if line is not None and len(line.split(";")) < 16
    }
    scoreable = {
        key: row
        for key, row in short_requests.items()
        if row and model.design.knows(row)
    }
    responses = tables.run(logistic.bank_short_request_scores)
    expected = dict.fromkeys(short_requests, "bad_input") | dict.fromkeys(
        scoreable, "scored"
    )
    assert statuses_by_key(responses) == expected
    assert_binary_scores(responses, "request_id", model, scoreable, mean_error=5e-4)


def test_keyless_job_splits_rows_independently_and_fits_on_train_split(tables):
    feature_cols = ["age", "job", "education", "marital"]
    valid_rows = [
        r
        for r in brute_force.filter_complete(tables.rows("bank_contacts"), feature_cols)
        if r["y"] in (0, 1)
    ]
    result = tables.run(keyless.bank_keyless_training_job)
    group_sizes = {
        tuple(row[name] for name in [*feature_cols, "label"]): row["n"]
        for row in result
    }
    assert group_sizes == Counter(
        tuple(row[name] for name in [*feature_cols, "y"]) for row in valid_rows
    )

    n, n_train, n_test = (
        brute_force.to_vector(result, name) for name in ("n", "n_train", "n_test")
    )
    prob_in_both_splits = 1 - 0.7**n - 0.3**n
    assert (n == n_train + n_test).all()
    assert n_train.sum() == pytest.approx(
        0.7 * n.sum(), abs=5 * math.sqrt(0.21 * n.sum())
    )
    tolerance = 5 * math.sqrt(prob_in_both_splits @ (1 - prob_in_both_splits))
    assert np.count_nonzero(n_train * n_test) == pytest.approx(
        prob_in_both_splits.sum(), abs=tolerance
    )

    train = [row for row in result for _ in range(row["n_train"])]
    reference_model = brute_force.Logistic(train, "label", feature_cols[1:], ["age"])
    scoreable = reference_model.known(result)
    assert scoreable == [row for row in result if row["probability"] is not None]
    probability, label, test_counts = brute_force.to_matrix(
        scoreable, ["probability", "label", "n_test"]
    ).T
    assert (
        np.abs(probability - reference_model.probabilities(scoreable)[:, 1]).mean()
        < 0.002
    )
    accuracy = np.average((probability > 0.5) == label, weights=test_counts)
    assert result[0]["accuracy"] == pytest.approx(accuracy)


def test_rescoring_open_contacts_replaces_previous_scores(small_tables, folder):
    contacts_df = small_tables.frame("bank_contacts")
    logistic.score_open_contacts(contacts_df, folder)
    subset_df = contacts_df.filter("y IS NOT NULL OR age < 40")
    rescored_df = logistic.score_open_contacts(subset_df, folder)
    assert rescored_df.count() == subset_df.filter("y IS NULL").distinct().count()
    assert_same_rows(
        VersionedTable(small_tables.spark, f"{folder}/scores").latest(), rescored_df
    )
