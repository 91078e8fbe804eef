import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm.language_model.network import Network, Weights
from tabfit.llm.language_model.scoring import score_documents
from tabfit.llm.queries import language_model_scores
from tests.llm.corpus import edge_case_rows, random_text, table
from tests.support import assert_same_rows

N_SYMBOLS, UNITS = 30, 4
COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


@pytest.fixture
def network():
    untrained = Network.untrained(np.arange(N_SYMBOLS) ** 2, UNITS)
    rng = np.random.default_rng(1)
    weights = Weights(*(rng.normal(0, 0.7, array.shape) for array in untrained.weights))
    return replace(untrained, weights=weights)


def score_token_by_token(network, symbols):
    weights = network.weights
    starts = network.class_starts
    hidden, previous, log_likelihood = np.zeros(UNITS), N_SYMBOLS, 0.0
    for row in network.rows[symbols].tolist():
        input_proj = np.split(
            weights.inputs @ np.append(weights.embeddings[previous], 1), 3
        )
        hidden_proj = np.split(weights.recurrent @ hidden, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in range(2)
        )
        hidden = update * hidden + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(starts, row, "right") - 1
        class_scores, token_scores = (
            np.exp(m @ np.append(hidden, 1)) for m in weights[-2:]
        )
        log_likelihood += np.log(class_scores[class_id] / class_scores.sum())
        log_likelihood += np.log(
            token_scores[row]
            / token_scores[starts[class_id] : starts[class_id + 1]].sum()
        )
        previous = row
    return log_likelihood


def expected_unigram_stats(rows, is_held_out):
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out_mask = [is_held_out(doc_id) for doc_id, _ in rows]
    counts = Counter(
        word
        for words, held_out in zip(tokens, held_out_mask)
        if not held_out
        for word in words
    )
    n_train_tokens = counts.total()
    for (doc_id, _), words, held_out in zip(rows, tokens, held_out_mask):
        base_score = sum(
            math.log10((counts[word] + 1) / (n_train_tokens + len(counts) + 1))
            for word in words
        )
        yield doc_id, held_out, len(words), sum(
            word in counts for word in words
        ), n_train_tokens, base_score


def test_hidden_state_persists_across_windows_but_not_documents(network):
    rng = np.random.default_rng(2)
    documents = [rng.integers(N_SYMBOLS, size=size) for size in (1, 64, 65, 300, 7)]
    expected = [score_token_by_token(network, symbols) for symbols in documents]
    assert network.log_likelihoods(documents) == pytest.approx(expected)


def test_fixed_length_sequence_probabilities_sum_to_one(network):
    pairs = list(np.indices((N_SYMBOLS, N_SYMBOLS)).reshape(2, -1).T)
    assert np.exp(network.log_likelihoods(pairs)).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    documents = [rng.integers(N_SYMBOLS, size=size) for size in (5, 4)]
    targets = network.rows[np.concatenate([*documents, [0]])][:, np.newaxis]
    inputs = np.roll(targets, 1)
    inputs[[0, 5]] = N_SYMBOLS
    gradients, _ = network.gradients(
        inputs, targets, np.arange(10)[:, np.newaxis] < 9, 0.0
    )
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed = (
            {name: getattr(network.weights, name) + sign * step} for sign in (-1, 1)
        )
        ll_minus, ll_plus = (
            replace(
                network, weights=network.weights._replace(**override)
            ).log_likelihoods(documents)
            for override in perturbed
        )
        assert (gradient * step).sum() == pytest.approx(
            (ll_minus - ll_plus).sum() / 2, rel=1e-4
        )


def test_counts_are_exact_and_word_order_is_learned(spark):
    cycle = random_text(0, 40, "klmnopqrstuvw").split()
    texts = [" ".join(cycle[n % 40 :] + cycle * 2).title() for n in range(400)]
    shuffled = random.Random(0).sample(cycle, 40)
    rows = [
        (-1, " ".join(cycle)),
        (-2, " ".join(shuffled)),
        (-3, f"new {'x' * 40}a {'x' * 40}b"),
    ]
    rows += [(500, "x" * 40 + "A"), *enumerate(texts), *edge_case_rows(1000)]
    scores_df = score_documents(
        table(spark, rows), F.col("doc_id") < 0, max_listed_words=100
    )
    assert_same_rows(
        scores_df.select(*COUNT_COLUMNS),
        expected_unigram_stats(rows, lambda doc_id: (doc_id or 0) < 0),
    )
    scores_by_id = dict(scores_df.select("doc_id", "score").collect())
    assert all(-math.inf < score < 0 for score in scores_by_id.values())
    assert scores_by_id[-1] > scores_by_id[-2] / 3


def test_network_beats_unigram_baseline_on_held_out_documents(small_tables):
    scores = small_tables.run(language_model_scores)
    rows = [(doc["doc_id"], doc["text"]) for doc in small_tables.rows("documents")]
    expected = expected_unigram_stats(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(
        [[row[name] for name in COUNT_COLUMNS] for row in scores], expected
    )
    held_out = [row for row in scores if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.05
