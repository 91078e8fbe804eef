"""Shared assertions for classification job tests."""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pytest

from tests import brute_force
from tests.support import Query, Tables, index_by_key

PARAM_GRID = [
    (reg_param, fit_intercept, elastic_net)
    for reg_param in (0.1, 0.01)
    for fit_intercept in (True, False)
    for elastic_net in (0.0, 0.5, 1.0)
]


def parametrize_queries(*cases: tuple[Query, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``query`` and its reference SQL ``statement``."""
    test_ids = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "statement"), cases, ids=test_ids)


def request_lines(tables: Tables, model_name: str) -> dict[int, str | None]:
    """Map each distinct request ID for the given model to its raw line."""
    requests = tables.rows("score_requests")
    return {
        r["request_id"]: r["raw_line"]
        for r in requests
        if r["model_name"] == model_name
    }


def assert_consistent_confusion(cells: Sequence[dict], labels: np.ndarray) -> None:
    """Assert that a 2x2 confusion matrix matches the label counts and its reported accuracy."""
    counts = {(cell["label"], cell["prediction"]): cell["n"] for cell in cells}
    assert sorted(counts) == [(0, 0), (0, 1), (1, 0), (1, 1)] and len(cells) == 4
    for cell in cells:
        label = cell["label"]
        assert (
            cell["n_label"]
            == counts[label, 0] + counts[label, 1]
            == (labels == label).sum()
        )
        assert cell["accuracy"] == pytest.approx(
            (counts[0, 0] + counts[1, 1]) / len(labels)
        )


def assert_confusion_matches(
    model: brute_force.Logistic, test_rows: list[dict], cells: list[dict]
) -> None:
    """Assert that the confusion matrix matches the reference model's.

    A small tolerance allows for rows right at the decision threshold.
    """
    scoreable = model.known(test_rows)
    labels = brute_force.to_vector(scoreable, model.label)
    assert_consistent_confusion(cells, labels)
    expected = Counter(zip(labels, model.predict(scoreable), strict=True))
    for cell in cells:
        expected_count = expected[cell["label"], cell["prediction"]]
        assert abs(cell["n"] - expected_count) <= 1 + len(scoreable) / 2000


def assert_binary_scores(
    scores: list[dict],
    key: str,
    model: brute_force.Logistic,
    scoreable: Mapping[int, dict],
    mean_error: float,
) -> None:
    """Assert that exactly the scoreable rows have probabilities, close to the reference model's."""
    scored_by_id = index_by_key(
        (row for row in scores if row["probability"] is not None), key
    )
    assert scored_by_id.keys() == scoreable.keys()
    actual = np.array([scored_by_id[row_id]["probability"] for row_id in scoreable])
    assert (
        np.abs(actual - model.probabilities(list(scoreable.values()))[:, 1]).mean()
        < mean_error
    )
    for row in scores:
        probability = row["probability"]
        assert row["prediction"] == (
            None if probability is None else int(probability > 0.5)
        )


def statuses_by_key(rows: list[dict], key: str = "request_id") -> dict[int, str]:
    return {row_id: row["status"] for row_id, row in index_by_key(rows, key).items()}
