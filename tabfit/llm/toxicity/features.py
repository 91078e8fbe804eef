"""Tokenization and feature hashing. A token's features are the whole word and its prefixes."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabfit.llm.texts import GOLDEN_RATIO_64, TokenizedTexts, mix64

FEATURE_BITS = 22
_PREFIX_LENGTHS = range(3, 13)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Latin-1, Greek and Cyrillic uppercase letters, whose lowercase forms have the same UTF-8 length.
_UPPERCASE_PATTERN = re.compile(rb"\xc3[\x80-\x9e]|\xce[\x91-\xa9]|\xd0[\x80-\xaf]")


class Features(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format: each entry's token and feature index."""

    tokens: np.ndarray
    features: np.ndarray


def tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    """Lowercase the texts and split them on non-alphanumeric ASCII characters."""
    return TokenizedTexts.of(
        [text if text.isascii() else _lowercase(text) for text in texts], _SEPARATORS
    )


def extract_token_features(words: TokenizedTexts) -> Features:
    """Return a hashed feature for each token and each of its proper prefixes of 3 to 12 bytes."""
    token_indices = np.flatnonzero(words.lengths)
    tokens = [token_indices]
    hashes = [words.hashes()[token_indices]]
    for length in _PREFIX_LENGTHS:
        token_indices = token_indices[words.lengths[token_indices] > length]
        prefixes = words.bytes_at(token_indices, 0, min(length, 8))
        if length > 8:
            prefixes = prefixes * GOLDEN_RATIO_64 + words.bytes_at(
                token_indices, 8, length - 8
            )
        tokens.append(token_indices)
        hashes.append(mix64(prefixes))
    features = np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
    return Features(np.concatenate(tokens), features.view(np.int64))


def _lowercase(text: bytes) -> bytes:
    return _UPPERCASE_PATTERN.sub(
        lambda match: match[0].decode().lower().encode(), text
    )
