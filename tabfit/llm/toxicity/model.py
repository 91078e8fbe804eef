"""Train a toxicity tagger on labelled documents and use it for distributed scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    offsets,
    make_text_udf,
    slice_by_size,
    to_utf8_bytes,
)
from tabfit.llm.toxicity.crf import Crf, fit_crf
from tabfit.llm.toxicity.features import extract_token_features, tokenize
from tabfit.llm.toxicity.labelling import build_labelled_tokens
from tabfit.tables.workspace import ScratchDirectory

_RESULT_SCHEMA = "score double, toxic_spans array<struct<start: int, end: int>>"
_CALIBRATION_L2 = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger plus a logistic regression that scores documents from aggregated marginals."""

    crf: Crf
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that ``text`` is toxic) and ``toxic_spans`` columns.

        A span covers consecutive tokens with a toxic probability of at least 0.5. Its ``start``
        and exclusive ``end`` are code point offsets. Null and empty texts are scored like any
        text with no toxic tokens.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.crf.weights)
        bias = self.crf.bias
        transitions = self.crf.transitions
        calibration = self.calibration

        def score_batch(texts: list[bytes]) -> pa.Array:
            tokens = tokenize(texts)
            marginals = _toxic_marginals(
                Crf(broadcast_weights.value, bias, transitions), tokens
            )
            fields = [
                _sigmoid(_summarize_marginals(tokens, marginals) @ calibration),
                _extract_toxic_spans(tokens, marginals >= 0.5),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "toxic_spans"])

        result = make_text_udf(score_batch, _RESULT_SCHEMA)(to_utf8_bytes())
        return docs.withColumns(
            {name: result[name] for name in ("score", "toxic_spans")}
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 20 * 2**20,
    max_passages: int = 24_000,
) -> ToxicityModel:
    """Train on the ``text`` of ``docs``, joined by ``doc_id`` to ``labels`` with ``toxic`` 0 or 1.

    Whole documents are sampled by ID hash, up to ``max_documents`` documents and ``max_bytes`` of
    text. Each class gets half of both limits. The tagger is trained on up to ``max_passages``
    five-token passages from the sample.

    Label rows containing nulls are ignored, and an ID with conflicting labels is treated as toxic.
    If either class is missing, no tokens are tagged and all texts get nearly the same score, which
    is below 0.5 if there are no labels.
    """
    texts, is_toxic, weights = _sample_documents(
        docs, labels, max_documents // 2, max_bytes // 2
    )
    crf = fit_crf(*build_labelled_tokens(texts, is_toxic, max_passages))
    return ToxicityModel(crf, _calibrate(crf, texts, is_toxic, weights))


def _sample_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return sampled texts, labels and weights that restore class priors. Limits are per class."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    id_hash = F.xxhash64("doc_id")
    with ScratchDirectory(docs.sparkSession) as scratch:
        valid_labels = scratch.store(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
        )
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        clean, toxic = (
            valid_labels.filter(F.col("toxic") == label)
            .orderBy(id_hash)
            .limit(max_docs)
            for label in (0, 1)
        )
        texts = docs.select("doc_id", to_utf8_bytes().alias("text")).filter(
            F.length("text") <= max_bytes
        )
        sampled = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        sampled = sampled.groupBy("toxic", "doc_id").agg(F.min("text").alias("text"))
        sampled = scratch.store(
            sampled.withColumn("n_bytes", F.length("text")), "drawn"
        )
        # Window over lengths only: each class goes to one task, and its texts may far exceed the budget.
        cumulative_bytes = F.sum("n_bytes").over(
            Window.partitionBy("toxic").orderBy(id_hash)
        )
        selected_ids = sampled.select(
            "doc_id", (cumulative_bytes <= max_bytes).alias("fits")
        ).filter("fits")
        selected_docs = sampled.join(F.broadcast(selected_ids), "doc_id", "semi")
        rows = sorted(selected_docs.select(id_hash, "toxic", "text").collect())
    is_toxic = np.array([row.toxic == 1 for row in rows], bool)
    sample_counts = np.bincount(is_toxic, minlength=2)
    weights = np.array(
        [class_counts[row.toxic] / sample_counts[row.toxic] for row in rows]
    )
    return (
        [bytes(row.text) for row in rows],
        is_toxic,
        weights * len(rows) / max(weights.sum(), 1),
    )


def _calibrate(
    crf: Crf, texts: Sequence[bytes], is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the logistic regression by Newton's method, adding an empty text as a clean example."""
    texts, is_toxic, weights = (
        [*texts, b""],
        np.append(is_toxic, False),
        np.append(weights, 1),
    )
    batches = (
        tokenize(texts[chunk])
        for chunk in slice_by_size(np.array(list(map(len, texts))), CHUNK_BYTES)
    )
    features = np.concatenate(
        [
            _summarize_marginals(tokens, _toxic_marginals(crf, tokens))
            for tokens in batches
        ]
    )
    coefficients = np.zeros(features.shape[1])
    penalty = _CALIBRATION_L2 * np.eye(len(coefficients))
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - is_toxic)) + penalty @ coefficients
        hessian = (features.T * weights * scores * (1 - scores)) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _toxic_marginals(crf: Crf, tokens: TokenizedTexts) -> np.ndarray:
    is_text_end = tokens.lengths == 0
    return (
        crf.marginals(extract_token_features(tokens), np.roll(is_text_end, 1)).toxic
        * ~is_text_end
    )


def _summarize_marginals(tokens: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, and log count and density of toxic tokens.

    Marginals are raised to the fourth power so that small values do not accumulate in long texts.
    """
    soft_count = tokens.sum_by_text(np.square(marginals * marginals))
    density = 100 * soft_count / np.diff(tokens.first_words)
    max_marginal = np.maximum.reduceat(marginals, tokens.first_words[:-1])
    return np.column_stack(
        [
            np.ones(len(soft_count)),
            max_marginal,
            np.log1p(soft_count),
            np.log1p(density),
        ]
    )


def _extract_toxic_spans(tokens: TokenizedTexts, is_toxic: np.ndarray) -> pa.Array:
    boundaries = np.flatnonzero(np.diff(is_toxic, prepend=False))
    first = boundaries[::2]
    last = boundaries[1::2] - 1
    text_indices = np.searchsorted(tokens.first_words, first, "right") - 1
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
    )
    byte_offsets = (
        tokens.text_starts[text_indices],
        tokens.starts[first],
        tokens.starts[last] + tokens.lengths[last],
    )
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    bounds = [
        (start - text_start).astype(np.int32),
        (end - text_start).astype(np.int32),
    ]
    span_counts = np.bincount(text_indices, minlength=len(tokens.first_words) - 1)
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(offsets(span_counts), spans)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
