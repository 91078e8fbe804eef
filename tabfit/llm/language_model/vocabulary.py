"""Count the words in a corpus and map them to the network's few thousand symbols.

The most frequent words each get a dedicated symbol. Other words are hashed by prefix and trailing
punctuation into *spelling* buckets, with one symbol per bucket. Within a bucket, a word is weighted
by its count plus one (add-one smoothing), and one more unit is reserved for unknown words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.texts import TokenizedTexts, chunk_batch, offsets, mix64

N_SPELLING_BUCKETS = 2048
ENCODED_SCHEMA = (
    "symbols binary, log_counts double, n_known bigint, unlisted array<bigint>"
)
_PUNCTUATION_CODES = np.array(
    [b",.!?:;".find(code) + 1 for code in range(256)], np.uint64
)
_CHUNK_BYTES = 2**21


class Vocabulary(NamedTuple):
    """Corpus totals, the most frequent words, and aggregate counts per symbol.

    ``words`` (64-bit hashes) and ``counts`` are sorted by descending count, and the first
    ``n_own_symbols`` words map to the first symbols. ``shares`` holds each symbol's total count
    after add-one smoothing.
    """

    n_tokens: int
    n_words: int
    words: np.ndarray
    counts: np.ndarray
    n_own_symbols: int
    symbol_counts: np.ndarray
    shares: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Count the tokens in the binary ``text`` column, including end-of-text tokens.

    Returns ``word, spelling, n``.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                TokenizedTexts.of(c["text"].to_pylist())
                for c in chunk_batch(batch, "text", _CHUNK_BYTES)
            )
            chunk_counts = [
                _aggregate_counts(words.hashes().view(np.int64), _hash_spellings(words))
                for words in chunks
            ]
            totals = _aggregate_counts(
                *(np.concatenate(column) for column in zip(*chunk_counts))
            )
            yield pa.record_batch(list(totals), ["word", "spelling", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, spelling short, n bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.min("spelling").alias("spelling"), F.sum("n").alias("n")
    )


def build_vocabulary(
    counts: DataFrame, n_own_symbols: int, max_vocab_size: int
) -> Vocabulary:
    """Aggregate ``counts`` and collect at most ``max_vocab_size`` of the most frequent words."""
    freq_bin = F.floor(F.log2("n") * 4)
    histogram = (
        counts.groupBy("spelling", freq_bin).agg(F.count("*"), F.sum("n")).toArrow()
    )
    spelling, bin_ids, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    n_words_at_or_above = np.cumsum(np.bincount(bin_ids, n_words)[::-1])[::-1]
    min_bin = int(np.count_nonzero(n_words_at_or_above > max_vocab_size))
    top_words = counts.where(freq_bin >= min_bin).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])

    dedicated = top_words.slice(0, n_own_symbols)
    dedicated_spelling = dedicated["spelling"].to_numpy()
    dedicated_counts = dedicated["n"].to_numpy()
    bucket_sizes, bucket_counts = (
        np.bincount(spelling, weights, N_SPELLING_BUCKETS)
        - np.bincount(dedicated_spelling, dedicated_weights, N_SPELLING_BUCKETS)
        for weights, dedicated_weights in (
            (n_words, None),
            (n_tokens, dedicated_counts),
        )
    )
    return Vocabulary(
        int(n_tokens.sum()),
        int(n_words.sum()),
        top_words["word"].to_numpy(),
        top_words["n"].to_numpy(),
        len(dedicated),
        np.concatenate([dedicated_counts, bucket_counts]),
        np.concatenate([dedicated_counts, bucket_counts + bucket_sizes]) + 1,
    )


def encode(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the ``ENCODED_SCHEMA`` columns.

    ``symbols`` holds the 16-bit symbol IDs. ``log_counts`` sums log10(count + 1) over the
    ``n_known`` in-vocabulary words. ``unlisted`` holds the hashes of out-of-vocabulary words, whose
    counts still need to be looked up.
    """
    vocab_index = pd.Index(vocabulary.words)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    for batch in batches:
        for chunk in chunk_batch(batch, "text"):
            words = TokenizedTexts.of(chunk["text"].to_pylist())
            hashes = words.hashes().view(np.int64)
            indices = vocab_index.get_indexer(hashes)
            in_vocab = indices >= 0
            has_own_symbol = in_vocab & (indices < vocabulary.n_own_symbols)
            symbols = np.where(
                has_own_symbol,
                indices,
                vocabulary.n_own_symbols + _hash_spellings(words),
            )
            symbols_by_text = np.split(symbols.astype("<u2"), words.first_words[1:-1])
            oov_arrays = offsets(words.sum_by_text(~in_vocab)), hashes[~in_vocab]
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    "symbols": [
                        text_symbols.tobytes() for text_symbols in symbols_by_text
                    ],
                    "log_counts": words.sum_by_text(log_counts[indices]),
                    "n_known": words.sum_by_text(in_vocab),
                    "unlisted": pa.ListArray.from_arrays(*oov_arrays),
                }
            )


def _hash_spellings(words: TokenizedTexts) -> np.ndarray:
    last_bytes = np.frombuffer(words.data, np.uint8)[words.starts + words.lengths - 1]
    punctuation_codes = _PUNCTUATION_CODES[last_bytes * (words.lengths > 0)]
    hashes = mix64(
        words.bytes_at(slice(None), 0, 3) | punctuation_codes << np.uint64(24)
    )
    return (hashes & np.uint64(N_SPELLING_BUCKETS - 1)).astype(np.int16)


def _aggregate_counts(
    words: np.ndarray, spellings: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, unique_words = pd.factorize(words)
    word_spellings = np.empty(len(unique_words), np.int16)
    word_spellings[codes] = spellings
    return unique_words, word_spellings, np.bincount(codes, counts).astype(np.int64)
