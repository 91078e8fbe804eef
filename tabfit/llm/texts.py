"""Utilities for batching whole texts into size-bounded chunks and tokenizing them with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the first item, is under ``limit``."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def chunk_batch(
    batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks holding about ``limit`` bytes of a binary or string column."""
    return (
        batch[chunk]
        for chunk in slice_by_size(pc.binary_length(batch[column]).to_numpy(), limit)
    )


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a non-null binary column."""

    @F.arrow_udf(return_type)
    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), limit)
        return pa.concat_arrays([func(texts[chunk].to_pylist()) for chunk in chunks])

    return compute_in_chunks


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    for _ in range(2):
        values = values * GOLDEN_RATIO_64
        values ^= values >> np.uint64(29)
    return values


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class TokenizedTexts:
    """The ASCII-lowercased words of a batch of texts. Each text ends with an empty sentinel word.

    ``starts`` and ``text_starts`` are byte offsets into ``data``, and ``first_words`` holds the
    index of each text's first word. ``text_starts`` and ``first_words`` have a trailing end offset.
    """

    data: bytes
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Self:
        """Tokenize texts by splitting on runs of ``separators``, which must include the space."""
        data = b" ".join([*texts, b""]).lower()
        in_word = data.translate(bytes(code not in separators for code in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = offsets([len(text) + 1 for text in texts])
        word_offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            uint64_windows(data),
            np.insert(starts, word_offsets[1:], text_starts[1:] - 1),
            np.insert(ends - starts, word_offsets[1:], 0),
            text_starts,
            word_offsets + np.arange(len(word_offsets)),
        )

    def bytes_at(
        self, word_indices: np.ndarray | slice, offset: int, count: int
    ) -> np.ndarray:
        """Read up to ``count`` (at most 8) bytes at ``offset`` in each selected word, as a uint64.

        The selected words must be at least ``offset`` bytes long.
        """
        available = np.minimum(self.lengths[word_indices] - offset, count)
        return (
            self.numbers[self.starts[word_indices] + offset]
            & _LOW_BYTE_MASKS[available]
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each whole word."""
        hashes = mix64(
            self.bytes_at(slice(None), 0, 8)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        over_8_bytes = np.flatnonzero(self.lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ self.bytes_at(over_8_bytes, 8, 8)
        )
        over_16_bytes = over_8_bytes[self.lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.lengths[over_16_bytes].tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start : start + n]) for start, n in spans
        )
        hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.add.reduceat(values, self.first_words[:-1])
