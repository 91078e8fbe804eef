import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tabfit.llm.queries import toxicity_scores
from tabfit.llm.toxicity.crf import Crf, fit_crf
from tabfit.llm.toxicity.features import Features
from tabfit.llm.toxicity.model import fit_toxicity
from tests.llm.corpus import edge_case_rows, random_text, table
from tests.support import index_by_key

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed):
    # The toxic terms are synthetic: one fixed word, and one stem with a random suffix.
    toxic_term = "Zonk" if seed % 2 else "wurx" + random_text(seed, 1, "klmnop")
    return f"{random_text(seed, 15)} {toxic_term}! {random_text(-seed, 15)}", toxic_term


def brute_force_marginals(scores, transitions):
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    transition_scores = [
        sum(transitions[a, b] for a, b in pairwise(path)) for path in paths
    ]
    weights = np.exp(paths @ scores + transition_scores)
    return weights @ paths / weights.sum()


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 9, 60)
    starts = np.cumsum(lengths) - lengths
    tokens = np.arange(lengths.sum())
    crf = Crf(rng.normal(0, 3, len(tokens)), np.array(-1.0), rng.normal(0, 2, (2, 2)))
    marginals = crf.marginals(Features(tokens, tokens), np.isin(tokens, starts)).toxic
    sequences = np.split(crf.weights + crf.bias, starts[1:])
    expected = [brute_force_marginals(scores, crf.transitions) for scores in sequences]
    assert marginals == pytest.approx(np.concatenate(expected))


def test_crf_learns_that_toxic_tokens_are_contiguous():
    words = np.array([0, 2, 0, 1, 2, 1] * 50)
    tokens = np.arange(len(words))
    features = Features(tokens, words)
    is_start = tokens % 3 == 0
    tags = tokens % 6 >= 3
    marginals = fit_crf(features, is_start, tags).marginals(features, is_start).toxic
    assert marginals[1] < 0.2 and marginals[4] > 0.8


def test_scores_unseen_documents_in_full_and_locates_toxic_spans(spark):
    texts = [
        make_toxic_text(n)[0] if n % 5 == 0 else random_text(n, 30)
        for n in range(1, 400)
    ]
    # Many near-duplicates of one toxic document must not make its benign words score as toxic.
    texts += [f"{random_text(999, 60)} zonk {n}" for n in range(100)]
    labels = [(n, int("!" in text or "zonk" in text)) for n, text in enumerate(texts)]
    labels += [(None, 1), (1000, None), (1001, 0), (1006, 0), (1006, 0)]
    model = fit_toxicity(
        table(spark, [*enumerate(texts), *edge_case_rows(1000)]),
        table(spark, labels, LABEL_SCHEMA),
    )

    cases = [make_toxic_text(seed) for seed in range(2000, 2020)]
    cases += [(f"{random_text(7, 30_000)} zonk", "zonk"), (random_text(999, 60), None)]
    cases += [(text, None) for _, text in edge_case_rows(0)]
    scored = model.score(table(spark, enumerate(text for text, _ in cases))).collect()
    assert len(scored) == len(cases)
    for row in scored:
        toxic_term = cases[row.doc_id][1]
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(toxic_term)
        assert [row.text[start:end] for start, end in row.toxic_spans] == [
            toxic_term
        ] * bool(toxic_term)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = table(spark, [(0, make_toxic_text(1)[0]), (1, None)])
    scored = (
        fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert [(row.score < 0.5, row.toxic_spans) for row in scored] == [(True, [])] * 2


def test_classifies_held_out_documents_accurately(large_tables):
    scores = index_by_key(large_tables.run(toxicity_scores), "doc_id")
    assert len(scores) == len(large_tables.rows("documents"))
    for doc_id in random.Random(0).sample(sorted(scores), 100):
        assert scores[doc_id]["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    predictions_by_label = {0: [], 1: []}
    for label in large_tables.rows("labels"):
        if scores[label["doc_id"]]["held_out"]:
            predictions_by_label[label["toxic"]].append(
                scores[label["doc_id"]]["predicted"]
            )
    assert (
        np.mean(predictions_by_label[1]) > 0.85
        and np.mean(predictions_by_label[0]) < 0.02
    )
