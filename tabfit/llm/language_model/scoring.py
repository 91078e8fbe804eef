"""Distributed language model training and document scoring."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.language_model.network import Network, Weights
from tabfit.llm.language_model.vocabulary import (
    ENCODED_SCHEMA,
    Vocabulary,
    build_vocabulary,
    count_words,
    encode,
)
from tabfit.llm.texts import chunk_batch, make_text_udf, to_utf8_bytes
from tabfit.tables.summaries import tree_aggregate
from tabfit.tables.workspace import ScratchDirectory, materialize

MAX_WORD_SYMBOLS = 30_000
_TRAINING_CHUNK_BYTES = 2**21
_SCORING_CHUNK_BYTES = 2**24


def score_documents(
    docs: DataFrame,
    held_out: Column,
    units: int = 16,
    n_word_symbols: int = 2048,
    learning_rates: Sequence[float] = (0.05, 0.04, 0.025, 0.01),
    max_listed_words: int = 2**18,
) -> DataFrame:
    """Train on the ``docs`` (``doc_id``, ``text``) that are not held out, then score every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Null or empty text has only that token. The result has one row for each row of ``docs``:

    - ``doc_id`` and ``held_out`` (null is treated as false);
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training total);
    - ``base_score``: the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``: the full text's log10 probability under the network.

    Training documents are hash-partitioned into one fold per learning rate. Each task trains on its
    partition of a fold, and the averaged weights initialize the next fold. With no training
    documents, the network stays untrained. Counts for up to ``max_listed_words`` frequent words are
    broadcast and only rarer words are joined, which avoids skewed join keys.
    """
    if n_word_symbols > MAX_WORD_SYMBOLS:
        raise ValueError(
            f"At most {MAX_WORD_SYMBOLS} words can be symbols of their own"
        )
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", held_out, to_utf8_bytes().alias("text"))
    with ScratchDirectory(spark) as scratch:
        word_counts = scratch.store(
            count_words(texts.filter(~F.col("held_out"))), "word-counts"
        )
        vocabulary = build_vocabulary(word_counts, n_word_symbols, max_listed_words)
        broadcast_vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))
        encoded = texts.mapInArrow(
            lambda batches: encode(batches, Vocabulary(*broadcast_vocabulary.value)),
            f"{texts.drop('text').schema.toDDL()}, {ENCODED_SCHEMA}",
        ).withColumn("row", F.monotonically_increasing_id())
        encoded = scratch.store(encoded, "encoded")

        network = Network.untrained(vocabulary.symbol_counts, units)
        fold = F.pmod(F.xxhash64("doc_id"), len(learning_rates))
        for fold_idx, lr in enumerate(learning_rates):
            network = _train(
                network, encoded.filter(~F.col("held_out") & (fold == fold_idx)), lr
            )
        return materialize(
            _compute_scores(encoded, word_counts, vocabulary, network),
            "document-scores",
        )


def _train(network: Network, encoded: DataFrame, lr: float) -> Network:
    """Train a model replica in each task and average the parameters, weighted by token count."""

    def train_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, list]]:
        chunks = (
            c
            for batch in batches
            for c in chunk_batch(batch, "symbols", _TRAINING_CHUNK_BYTES)
        )
        replica, n_tokens = network.trained(
            (_to_symbol_arrays(c["symbols"].to_pylist()) for c in chunks), lr
        )
        if n_tokens:
            yield n_tokens, list(replica.weights)

    def average_weights(
        left: tuple[int, list], right: tuple[int, list]
    ) -> tuple[int, list]:
        n_tokens = left[0] + right[0]
        return n_tokens, [
            a + (b - a) * (right[0] / n_tokens) for a, b in zip(left[1], right[1])
        ]

    averaged = tree_aggregate(
        encoded.select("symbols"), train_partition, average_weights
    )
    return replace(network, weights=Weights(*averaged[1])) if averaged else network


def _compute_scores(
    encoded: DataFrame, word_counts: DataFrame, vocabulary: Vocabulary, network: Network
) -> DataFrame:
    log_shares = np.log10(vocabulary.shares)

    def score_symbols(texts: list[bytes]) -> pa.Array:
        """Return each text's log10 probability, giving each word unit weight within its symbol."""
        documents = _to_symbol_arrays(texts)
        log_normalizers = [log_shares[symbols].sum() for symbols in documents]
        return pa.array(
            network.log_likelihoods(documents) / np.log(10) - log_normalizers
        )

    rare_word_stats = (
        encoded.select("row", F.explode("unlisted").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
            F.count("*").alias("n_rare"),
        )
    )
    scored = encoded.withColumns(
        {
            "n_tokens": (F.length("symbols") / 2).cast("bigint"),
            "per_share": make_text_udf(score_symbols, "double", _SCORING_CHUNK_BYTES)(
                "symbols"
            ),
        }
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("per_share")).alias("score"),
    )


def _to_symbol_arrays(texts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(symbols, "<u2") for symbols in texts]
