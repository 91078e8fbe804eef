"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.texts import chunk_batch, offsets, make_text_udf, to_utf8_bytes
from tabfit.tables.bounded import collect_bounded

UNDETERMINED = "und"
# With the default 2^17 buckets, the weight matrix takes 134 MB at this limit.
MAX_LANGUAGES = 256
_BLOCK_SIZE_CHARS = 2**16
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    All non-letter characters are treated as the same separator. Bucket 0 is reserved for positions
    with no n-gram.
    """

    longest: int = 4
    bits: int = 17

    def of(self, texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield hashed n-grams as sparse matrix blocks: row slice, row offsets and bucket indices.

        Each text is one row, and a long text may span several blocks.
        """
        padding = " " * self.longest
        padded = [
            f" {text.decode(errors='replace').lower()}{padding}" for text in texts
        ]
        joined = "".join([*padded, padding])
        starts = offsets(list(map(len, padded)))
        for start in range(0, starts[-1], _BLOCK_SIZE_CHARS):
            size = min(_BLOCK_SIZE_CHARS, starts[-1] - start)
            block = joined[start : start + size + self.longest].encode("utf-32-le")
            is_letter = np.strings.isalpha(np.frombuffer(block, "<U1"))
            codes = np.frombuffer(block, "<u4") * is_letter
            is_ngram_start = is_letter[:size] | is_letter[1 : size + 1]
            buckets = np.empty((size, self.longest), np.intp)
            hashes = np.ones(size, np.uint32)
            for shift in range(self.longest):
                hashes = (
                    hashes ^ (hashes >> 15) ^ codes[shift : size + shift]
                ) * _GOLDEN_RATIO_32
                buckets[:, shift] = (
                    np.maximum(hashes >> (32 - self.bits), 1) * is_ngram_start
                )
            first, last = (
                np.searchsorted(starts, [start, start + size - 1], "right") - 1
            )
            local_starts = np.maximum(starts[first : last + 1] - start, 0)
            yield slice(first, last + 1), local_starts * self.longest, buckets.ravel()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model with a log prior and a row of bucket log probabilities per language."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only ``text``.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model had no training data. Ties resolve to the first language in sorted order.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        hasher = self.ngrams
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]

        def classify(texts: list[bytes]) -> pa.Array:
            log_joint = np.tile(log_priors, (len(texts), 1))
            has_letter = np.zeros(len(texts), bool)
            for rows, starts, buckets in hasher.of(texts):
                has_letter[rows] |= np.maximum.reduceat(buckets, starts) > 0
                for lang_idx, weights in enumerate(broadcast_weights.value):
                    log_joint[rows, lang_idx] += np.add.reduceat(
                        weights.take(buckets), starts
                    )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            label_idx = np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
            fields = [pa.array(labels).take(label_idx), posterior * has_letter]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        result = make_text_udf(classify, "lang_pred string, score double")(
            to_utf8_bytes()
        )
        return docs.withColumns({name: result[name] for name in ("lang_pred", "score")})


def fit_language_identifier(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageIdentifier:
    """Fit the model on n-gram counts from every ``text`` with a non-null ``lang``.

    Counts are pre-aggregated per batch before the shuffle, so a dominant language does not cause
    skew. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", to_utf8_bytes().alias("text")
    )
    n_docs = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = tuple(sorted(n_docs))
    n_buckets = 2**hasher.bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                chunks = chunk_batch(
                    batch.filter(pc.equal(batch["lang"], lang)), "text"
                )
                blocks = (
                    block
                    for chunk in chunks
                    for block in hasher.of(chunk["text"].to_pylist())
                )
                counts = sum(
                    np.bincount(buckets, minlength=n_buckets)
                    for _, _, buckets in blocks
                )
                nonzero_buckets = np.flatnonzero(counts)
                flat_indices = languages.index(lang) * n_buckets + nonzero_buckets
                yield pa.record_batch(
                    {"cell": flat_indices, "n": counts[nonzero_buckets]}
                )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), n_buckets), smoothing, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    log_probabilities = np.log(counts / counts[:, 1:].sum(axis=1, keepdims=True))
    log_probabilities[:, 0] = 0
    priors = np.array([n_docs[language] for language in languages], float)
    return LanguageIdentifier(
        hasher, languages, np.log(priors / priors.sum()), log_probabilities
    )
