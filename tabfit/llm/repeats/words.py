"""Encode text as one symbol per word, so that passage matching can reuse the byte-level search.

Each symbol is the 64-bit hash of the ASCII-lowercased word. Whitespace is not encoded.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabfit.llm.texts import TokenizedTexts, offsets

WORD_WIDTH = 8


def encode_words(texts: list[bytes]) -> list[bytes]:
    """Encode each text as a sequence of ``WORD_WIDTH``-byte word hashes."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    return [
        hashes[start : end - 1].tobytes()
        for start, end in pairwise(words.first_words.tolist())
    ]


def to_text_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Map spans in word-encoded texts to byte ranges in the original texts.

    Each range runs from the start of the span's first word to the end of its last word.
    """
    words = TokenizedTexts.of(texts)
    rows = spans.value_parent_indices().to_numpy()
    start_word, end_word = (
        words.first_words[rows] + bound.to_numpy() // WORD_WIDTH
        for bound in spans.flatten().flatten()
    )
    starts = words.starts[start_word] - words.text_starts[rows]
    ends = (
        words.starts[end_word - 1]
        + words.lengths[end_word - 1]
        - words.text_starts[rows]
    )
    text_spans = pa.StructArray.from_arrays(
        [starts.astype("i4"), ends.astype("i4")], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        offsets(np.bincount(rows, minlength=len(texts))), text_spans
    )
