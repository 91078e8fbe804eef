"""Content-defined chunking with minimizers, so that identical substrings split identically.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the position
of the smallest 8-byte n-gram hash in its first third. A *phrase* is the chunk between consecutive
anchors. An anchor's *core* is the run of complete phrases that starts at the anchor and lies inside
every window with that anchor. Identical windows have identical cores at the same offsets, so
sorting only the suffixes that start at anchors (1 in 67 for 400-byte windows) misses no repeats.

In word-encoded text, windows and anchors are aligned to symbol boundaries. The anchor is the
smallest bigram hash in the first four ninths of a window (about 1 in 12 for 51-word windows).
"""

from typing import NamedTuple

import numpy as np
import xxhash

from tabfit.llm.texts import GOLDEN_RATIO_64, uint64_windows

# Cores have about three phrases, but dozens in periodic text, where the flanks cover the excess.
_MAX_CORE_PHRASES = 8
# Word-level cores have about two, so more prefix doubling would only re-sort periodic text.
_MAX_WORD_CORE_PHRASES = 2
_BLOCK_BYTES = 2**20
_POSITION_MASK = np.uint64(2**32 - 1)


class Phrases(NamedTuple):
    """Each phrase's hash, with the core and window bounds of its starting anchor.

    In periodic text, phrases whose windows recur unchanged at the next two anchors are omitted.
    ``periodic_start`` and ``periodic_end`` hold the byte ranges covered by those windows.
    """

    fingerprint: np.ndarray
    core_phrases: np.ndarray
    windows_start: np.ndarray
    core_start: np.ndarray
    core_end: np.ndarray
    windows_end: np.ndarray
    periodic_start: np.ndarray
    periodic_end: np.ndarray


def split_into_phrases(text: bytes, window: int, width: int = 1) -> Phrases:
    """Split a text of at least ``window`` bytes into phrases. The last few have no windows.

    ``width`` is the symbol size in bytes: 1, or ``WORD_WIDTH`` for word-encoded text.
    """
    n_candidates = window // 3 if width == 1 else window // width * 4 // 9
    ngram_bytes = min(8, n_candidates) if width == 1 else 2 * width
    anchors, first_windows = _find_anchors(text, n_candidates, ngram_bytes, width)
    phrase_ids = np.arange(len(anchors) - 1)
    last_range_start = (
        anchors[:-1] + window - 2 * (n_candidates - 1) * width - ngram_bytes
    )
    n_complete = (
        np.searchsorted(first_windows, last_range_start, "right") - 1 - phrase_ids
    )
    core_phrases = np.minimum(
        n_complete, _MAX_CORE_PHRASES if width == 1 else _MAX_WORD_CORE_PHRASES
    )
    core_bounds = anchors[:-1], anchors[phrase_ids + core_phrases] + ngram_bytes
    starts = first_windows[:-1]
    ends = np.minimum(first_windows[1:] - width + window, len(text))

    bounds = anchors.tolist()
    hashes = [
        xxhash.xxh3_64_intdigest(text[a : b + ngram_bytes])
        for a, b in zip(bounds, bounds[1:])
    ]
    fingerprints = np.array(hashes, np.uint64).view(np.int64)
    columns = fingerprints, core_phrases, starts, *core_bounds, ends
    is_repeat = fingerprints[1:] == fingerprints[:-1]
    if not is_repeat.any():
        return Phrases(*columns, starts[:0], ends[:0])

    run_ends = np.append(np.flatnonzero(~is_repeat) + 1, len(phrase_ids))
    periodic_until = anchors[run_ends[np.searchsorted(run_ends, phrase_ids, "right")]]
    recurs_twice = anchors[:-1] + 2 * np.diff(anchors) + window <= periodic_until
    is_omitted = np.append(False, is_repeat) & recurs_twice
    edges = np.flatnonzero(np.diff(is_omitted))
    filtered_columns = (column[~is_omitted] for column in columns)
    return Phrases(*filtered_columns, starts[edges[::2] + 1], ends[edges[1::2]])


def _find_anchors(
    text: bytes, n_candidates: int, ngram_bytes: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer positions and the start of the first range that selects each one.

    A minimizer is the leftmost minimum in a sliding range of ``n_candidates`` n-gram hashes.
    """
    range_bytes = (n_candidates - 1) * width + ngram_bytes
    anchors, first_windows, prev_anchor = [], [], -1
    for start in range(0, len(text) - range_bytes + 1, _BLOCK_BYTES):
        block = text[start : start + _BLOCK_BYTES + range_bytes - width]
        keys = _hash_ngrams(block, ngram_bytes, width)
        keys &= ~_POSITION_MASK
        keys |= np.arange(start, start + len(keys) * width, width, dtype=np.uint64)
        covered = 1
        while step := min(covered, n_candidates - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        minimizers = (keys & _POSITION_MASK).view(np.int64)
        change_indices = np.flatnonzero(
            minimizers != np.concatenate([[prev_anchor], minimizers[:-1]])
        )
        anchors.append(minimizers[change_indices])
        first_windows.append(start + change_indices * width)
        prev_anchor = minimizers[-1]
    return np.concatenate(anchors), np.concatenate(first_windows)


def _hash_ngrams(block: bytes, ngram_bytes: int, width: int) -> np.ndarray:
    if width == 1:
        return uint64_windows(block)[:-ngram_bytes] * (
            GOLDEN_RATIO_64 << np.uint64(64 - 8 * ngram_bytes)
        )
    words = np.frombuffer(block, np.uint64)
    return words[:-1] * GOLDEN_RATIO_64 + words[1:]
