"""Exact substring deduplication: find repeats in a corpus and remove them from its documents."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabfit.llm.repeats.doubling import rank_prefixes
from tabfit.llm.repeats.flanks import FLANKS_SCHEMA, find_repeated_ranges
from tabfit.llm.repeats.phrases import split_into_phrases
from tabfit.llm.repeats.words import WORD_WIDTH, to_text_spans, encode_words
from tabfit.llm.rows import ROW_KEY, join_on_row_key, row_key
from tabfit.llm.texts import chunk_batch, offsets, to_utf8_bytes
from tabfit.tables.workspace import ScratchDirectory, materialize

_STORED_FIELDS = ("fingerprint", "core_phrases", "periodic_start", "periodic_end")
_PHRASES_SCHEMA = pa.schema(
    dict.fromkeys(ROW_KEY, pa.int64())
    | dict.fromkeys(_STORED_FIELDS, pa.list_(pa.int32()))
    | {"fingerprint": pa.list_(pa.int64())}
)
_BOUND_FIELDS = ("windows_start", "core_start", "core_end", "windows_end")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _SearchConfig(NamedTuple):
    """Settings for finding ``window``-byte repeats in text encoded with ``width`` bytes per symbol.

    Texts shorter than ``min_bytes`` cannot contain a repeat. ``matches`` is the name of the column
    that holds the matched anchors.
    """

    matches: str
    window: int
    width: int
    min_bytes: int


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    min_words: int | None = None,
    cut_passages: bool = True,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including those within one document, even if they overlap. Matches
    are computed on the original input and never cross document boundaries. Adds these columns to
    ``docs`` (``doc_id``, ``text``):

    - ``removed_spans``: the maximal removed UTF-8 byte ranges, as half-open ``[start, end)``;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, dropping partially removed characters.

    If ``min_words`` is set, repeated passages of that many words are also removed, regardless of
    byte length, whitespace and ASCII case. ``passage_spans`` then holds their maximal byte ranges.
    If ``cut_passages`` is false, passages are only reported in that column, and the other columns
    depend on ``min_length`` alone.

    Null, empty and short texts are unchanged; null text gives empty ``kept_bytes``. Duplicate rows
    count as repeats of each other. Words and phrases are first identified by a 64-bit hash; all
    later comparisons are exact.
    """
    if min_length < 3:
        raise ValueError("A repeat must be at least 3 bytes long")
    if min_words is not None and min_words < 3:
        raise ValueError("A passage must be at least 3 words long")

    @F.arrow_udf("binary")
    def get_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _iter_retained_segments(texts, spans)],
            pa.binary(),
        )

    @F.arrow_udf("string")
    def get_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        retained_segments = _iter_retained_segments(texts, spans)
        decoded = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in retained_segments
        ]
        return pa.array(decoded, pa.string())

    byte_search = _SearchConfig("byte_matches", min_length, 1, min_length)
    searches = [byte_search]
    if min_words:
        word_search = _SearchConfig(
            "word_matches", min_words * WORD_WIDTH, WORD_WIDTH, 2 * min_words - 1
        )
        searches.append(word_search)
    with ScratchDirectory(docs.sparkSession) as scratch:
        candidates = _find_candidates(docs, searches, scratch)
        repeats = _find_repeated_spans(candidates, byte_search)
        if min_words:
            repeats = _with_passage_spans(
                repeats, _find_repeated_passages(candidates, word_search), cut_passages
            )
    annotated_docs = join_on_row_key(docs, repeats, "left")
    if min_words:
        annotated_docs = annotated_docs.withColumn(
            "passage_spans", _spans_or_empty("passage_spans")
        )
    has_removals = F.col("removed_spans").isNotNull()
    spans = _spans_or_empty("removed_spans")
    udf_input = F.when(has_removals, to_utf8_bytes()).otherwise(F.lit(b""))
    return annotated_docs.withColumns(
        {
            "removed_spans": spans,
            "kept_bytes": F.when(
                has_removals, get_retained_bytes(udf_input, spans)
            ).otherwise(to_utf8_bytes()),
            "kept_text": F.when(
                has_removals, get_retained_text(udf_input, spans)
            ).otherwise(F.col("text")),
        }
    )


def _spans_or_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.array().cast(_SPANS_TYPE))


def _select_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    return docs.where(F.octet_length("text") >= min_bytes).select(
        *row_key(), to_utf8_bytes().alias("text")
    )


def _with_passage_spans(
    repeats: DataFrame, passages: DataFrame, cut_passages: bool
) -> DataFrame:
    """Join byte-level and passage spans into one row per document.

    If ``cut_passages`` is true, also merge the passage spans into ``removed_spans``.
    """
    joined = repeats.join(passages, ROW_KEY, "full")
    if cut_passages:
        ranges = F.concat(
            _spans_or_empty("removed_spans"), _spans_or_empty("passage_spans")
        )
        joined = joined.withColumn(
            "removed_spans", F.arrow_udf(_merge_ranges, _SPANS_TYPE)(ranges)
        )
    return materialize(joined, "repeated-passages")


def _find_candidates(
    docs: DataFrame, searches: list[_SearchConfig], output_dir: ScratchDirectory
) -> DataFrame:
    """Return the texts that have a repeated core, with a nullable matches column for each search.

    All searches share a single shuffle of the corpus, and later stages read only these texts.
    Duplicate rows join to the same row of matches, and each remains a candidate.
    """
    texts = _select_texts(docs, min(search.min_bytes for search in searches))
    agg_exprs = [
        F.first(s.matches, ignorenulls=True).alias(s.matches) for s in searches
    ]
    with ScratchDirectory(docs.sparkSession) as scratch:
        matches_by_search = [
            _match_anchors(docs, search, scratch) for search in searches
        ]
        all_matches = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            matches_by_search,
        )
        matches_by_text = all_matches.groupBy(*ROW_KEY).agg(*agg_exprs)
        return output_dir.store(texts.join(matches_by_text, ROW_KEY), "candidates")


def _select_candidates(candidates: DataFrame, search: _SearchConfig) -> DataFrame:
    has_matches = F.col(search.matches).isNotNull()
    return candidates.where(has_matches).select(*ROW_KEY, "text", f"{search.matches}.*")


def _find_repeated_passages(candidates: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return ``ROW_KEY, passage_spans`` for the documents that contain repeated passages."""
    texts = _select_candidates(candidates, search).select(*ROW_KEY, "text")
    encoded_spans = _find_repeated_spans(candidates, search)
    encoded_spans = encoded_spans.withColumnRenamed("removed_spans", "passage_spans")
    texts_with_spans = texts.join(encoded_spans, ROW_KEY)
    return texts_with_spans.mapInArrow(
        _locate_passages, encoded_spans.schema
    ).dropDuplicates(ROW_KEY)


def _find_repeated_spans(candidates: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return ``ROW_KEY, removed_spans`` for texts with repeats, in bytes of the encoded text."""
    window, width = search.window, search.width
    matched = _select_candidates(candidates, search)
    with ScratchDirectory(candidates.sparkSession) as scratch:
        flanks = matched.select(*ROW_KEY, "text", "anchors").mapInArrow(
            lambda batches: _extract_flanks(batches, window, width),
            from_arrow_schema(FLANKS_SCHEMA),
        )
        periodic_ranges = F.inline(F.arrays_zip("periodic_start", "periodic_end"))
        ranges = find_repeated_ranges(flanks, window, scratch, width)
        ranges = ranges.union(matched.select(*ROW_KEY, periodic_ranges))
        merge_udf = F.arrow_udf(_merge_ranges, _SPANS_TYPE)
        spans = merge_udf(F.collect_list(F.struct("start", "end"))).alias(
            "removed_spans"
        )
        return materialize(ranges.groupBy(*ROW_KEY).agg(spans), "repeated-spans")


def _match_anchors(
    docs: DataFrame, search: _SearchConfig, output_dir: ScratchDirectory
) -> DataFrame:
    """For each row with repeated cores, return their indices and ranks and its periodic ranges."""
    window, width = search.window, search.width
    with ScratchDirectory(docs.sparkSession) as scratch:
        parsed = _select_texts(docs, search.min_bytes).mapInArrow(
            lambda batches: _parse_phrases(batches, window, width),
            from_arrow_schema(_PHRASES_SCHEMA),
        )
        parsed = scratch.store(
            parsed.withColumn("doc", F.monotonically_increasing_id()), "phrases"
        )
        suffixes = parsed.select(
            "doc",
            "core_phrases",
            F.posexplode("fingerprint").alias("position", "symbol"),
        ).withColumn("threshold", F.col("core_phrases")[F.col("position")])
        matches = F.struct("anchors", "periodic_start", "periodic_end")
        matched = (
            rank_prefixes(suffixes, scratch)
            .groupBy("doc")
            .agg(F.collect_list(F.struct("position", "rank")).alias("anchors"))
            .join(parsed, "doc")
            .select(*ROW_KEY, matches.alias(search.matches))
        )
        return output_dir.store(matched, "matches")


def _encode_texts(chunk: pa.RecordBatch, width: int) -> list[bytes]:
    texts = chunk["text"].to_pylist()
    return texts if width == 1 else encode_words(texts)


def _parse_phrases(
    batches: Iterable[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_batch(batch, "text"):
            texts = _encode_texts(chunk, width)
            rows = [row for row, text in enumerate(texts) if len(text) >= window]
            if not rows:
                continue
            phrases = [split_into_phrases(texts[row], window, width) for row in rows]
            fields = ([getattr(p, name) for p in phrases] for name in _STORED_FIELDS)
            list_arrays = [
                pa.ListArray.from_arrays(
                    offsets(list(map(len, field))), np.concatenate(field)
                )
                for field in fields
            ]
            yield pa.record_batch(
                [*chunk.select(ROW_KEY).take(rows).columns, *list_arrays],
                _PHRASES_SCHEMA,
            )


def _extract_flanks(
    batches: Iterable[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per matched anchor that has windows, with their bytes on each side of the core."""
    for batch in batches:
        for chunk in chunk_batch(batch, "text"):
            texts = _encode_texts(chunk, width)
            rows = chunk["anchors"].value_parent_indices().to_numpy()
            position, rank = (
                field.to_numpy() for field in chunk["anchors"].flatten().flatten()
            )
            # Re-split the candidates to avoid storing and shuffling the bounds of every phrase.
            phrases = [split_into_phrases(text, window, width) for text in texts]
            match_indices = (
                offsets([len(p.fingerprint) for p in phrases])[rows] + position
            )
            start, core_start, core_end, end = (
                np.concatenate([getattr(p, name) for p in phrases])[match_indices]
                for name in _BOUND_FIELDS
            )
            bounds = np.column_stack([rows, start, core_start, core_end, end]).tolist()
            left_flanks = [texts[i][a:b][::-1] for i, a, b, _, _ in bounds]
            right_flanks = [texts[i][a:b] for i, _, _, a, b in bounds]
            keys = chunk.select(ROW_KEY).take(rows).columns
            columns = [
                *keys,
                core_start,
                rank,
                window - (core_end - core_start),
                left_flanks,
                right_flanks,
            ]
            yield pa.record_batch(columns, FLANKS_SCHEMA).filter(start + window <= end)


def _locate_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_batch(batch, "text"):
            spans = to_text_spans(chunk["text"].to_pylist(), chunk["passage_spans"])
            yield chunk.select(ROW_KEY).append_column("passage_spans", spans)


def _merge_ranges(ranges: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent ranges, packing the row index into the high bits."""
    row_prefix = ranges.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_prefix | bound.to_numpy()) for bound in ranges.flatten().flatten()
    )
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts.astype("i4"), ends.astype("i4")], ["start", "end"]
    )
    row_offsets = np.searchsorted(starts >> 32, np.arange(len(ranges) + 1))
    return pa.ListArray.from_arrays(row_offsets, spans)


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed in zip(texts, spans):
        text, removed = text.as_py(), removed.as_py()
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]
