"""Weak supervision: derive token labels from document labels.

A *toxic feature* is a word or prefix that is significantly overrepresented in toxic documents.
In toxic documents, tokens with such a feature are labelled toxic. In clean documents, all tokens
are labelled clean.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from tabfit.llm.texts import CHUNK_BYTES, GOLDEN_RATIO_64, TokenizedTexts, slice_by_size
from tabfit.llm.toxicity.features import (
    FEATURE_BITS,
    Features,
    extract_token_features,
    tokenize,
)

# A toxic feature's minimum count of toxic documents, and its minimum lift over clean documents.
_MIN_DOCUMENTS = 3
_MIN_LIFT = 12
# Log-likelihood ratio thresholds: over all toxic documents, and over those not yet covered.
_STRONG_EVIDENCE_THRESHOLD = 25
_MIN_EVIDENCE = 10
# Documents with a lower fraction of unseen trigrams are near-duplicates, not independent evidence.
_MIN_NOVELTY = 0.2
_RUN_SAMPLING = np.uint64(4)
_CONTEXT_SIZE = 2


def build_labelled_tokens(
    texts: Sequence[bytes], is_toxic: np.ndarray, max_passages: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Sample short training passages and return their token features, sequence-start mask and tags.

    Up to a third of ``max_passages`` is centered on each of three groups: toxic tokens, hard
    negatives (clean tokens that share a feature with a toxic token), and all other tokens. Toxic
    documents without a toxic feature are skipped, because their toxic tokens are unknown.
    """
    words = tokenize(texts)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.first_words)
    )
    chunks = [
        slice(words.first_words[chunk.start], words.first_words[chunk.stop])
        for chunk in slice_by_size(np.diff(words.text_starts), CHUNK_BYTES)
    ]

    def has_any_feature(feature_mask: np.ndarray) -> np.ndarray:
        token_mask = np.zeros(len(text_ids), bool)
        for chunk in chunks:
            tokens, features = extract_token_features(_select_words(words, chunk))
            token_mask[chunk][tokens[feature_mask[features]]] = True
        return token_mask

    tags = is_hard_negative = np.zeros(len(text_ids), bool)
    is_usable = np.zeros(len(texts), bool)
    if is_toxic.any() and not is_toxic.all():
        is_usable = _deduplication_mask(words, text_ids, is_toxic, chunks)
        selected_features = _select_toxic_features(
            *_features_by_text(words, text_ids, is_usable, chunks), is_toxic
        )
        tags = has_any_feature(selected_features) & is_toxic[text_ids]
        selected_features[
            extract_token_features(_select_words(words, tags)).features
        ] = True
        is_hard_negative = has_any_feature(selected_features) & ~is_toxic[text_ids]
        is_usable &= ~is_toxic | (words.sum_by_text(tags) > 0)

    rng = np.random.default_rng(0)
    strata = tags, is_hard_negative, ~tags & ~is_hard_negative
    pools = (np.flatnonzero(is_usable[text_ids] & stratum) for stratum in strata)
    centers = np.concatenate(
        [
            rng.choice(pool, min(len(pool), max_passages // 3), replace=False)
            for pool in pools
        ]
    )[:, np.newaxis]
    context_windows = centers + np.arange(-_CONTEXT_SIZE, _CONTEXT_SIZE + 1)
    start, end = (words.first_words[text_ids[centers] + offset] for offset in (0, 1))
    in_bounds = (start <= context_windows) & (context_windows < end)
    sampled_tokens = context_windows[in_bounds]
    is_start = (in_bounds.cumsum(axis=1) == 1)[in_bounds]
    return (
        extract_token_features(_select_words(words, sampled_tokens)),
        is_start,
        tags[sampled_tokens],
    )


def _select_words(
    words: TokenizedTexts, selection: np.ndarray | slice
) -> TokenizedTexts:
    return replace(
        words, starts=words.starts[selection], lengths=words.lengths[selection]
    )


def _deduplication_mask(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
    chunks: Sequence[slice],
) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts with the same label."""
    trigrams, trigram_text_ids = [], []
    for chunk in chunks:
        hashes = _select_words(words, chunk).hashes()
        ids = text_ids[chunk][2:]
        keys = (
            (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64
            + hashes[2:]
            + is_toxic[ids]
        )
        is_sampled = (keys % _RUN_SAMPLING == 0) & (ids == text_ids[chunk][:-2])
        trigrams.append(keys[is_sampled])
        trigram_text_ids.append(ids[is_sampled])
    trigram_text_ids = np.concatenate(trigram_text_ids)
    first_seen = np.unique(np.concatenate(trigrams), return_index=True)[1]
    n_new, n_total = (
        np.bincount(x, minlength=len(is_toxic))
        for x in (trigram_text_ids[first_seen], trigram_text_ids)
    )
    return n_new >= _MIN_NOVELTY * n_total


def _features_by_text(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    is_usable: np.ndarray,
    chunks: Sequence[slice],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs of the usable texts, as parallel arrays."""
    pair_text_ids, features = [], []
    for chunk in chunks:
        entries = extract_token_features(_select_words(words, chunk))
        entry_text_ids = text_ids[chunk][entries.tokens].astype(np.int64)
        pairs = np.sort(
            (entry_text_ids << FEATURE_BITS | entries.features)[
                is_usable[entry_text_ids]
            ]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        pair_text_ids.append((pairs >> FEATURE_BITS).astype(np.int32))
        features.append((pairs % 2**FEATURE_BITS).astype(np.int32))
    return np.concatenate(pair_text_ids), np.concatenate(features)


def _select_toxic_features(
    text_ids: np.ndarray, features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the toxic features.

    Select all features with strong evidence first, then greedily add the best feature for the toxic
    texts that are not yet covered.
    """
    in_toxic = is_toxic[text_ids]
    clean_counts = np.bincount(features[~in_toxic], minlength=2**FEATURE_BITS)
    n_clean = np.count_nonzero(~in_toxic)
    text_ids = text_ids[in_toxic]
    features = features[in_toxic]
    candidates, counts = np.unique(features, return_counts=True)
    meets_min_lift, is_selected = np.zeros((2, 2**FEATURE_BITS), bool)
    expected_counts = clean_counts[candidates] * len(features) / max(n_clean, 1)
    meets_min_lift[candidates] = counts >= _MIN_LIFT * expected_counts
    while len(features) and n_clean:
        candidates, counts = np.unique(features, return_counts=True)
        evidence = _log_likelihood_ratio(
            counts, clean_counts[candidates], len(features) / n_clean
        )
        evidence *= meets_min_lift[candidates]
        if evidence.max() < _MIN_EVIDENCE:
            break
        threshold = (
            evidence.max()
            if is_selected.any()
            else min(evidence.max(), _STRONG_EVIDENCE_THRESHOLD)
        )
        is_selected[candidates[evidence >= threshold]] = True
        is_uncovered = ~np.isin(text_ids, text_ids[is_selected[features]], kind="table")
        text_ids = text_ids[is_uncovered]
        features = features[is_uncovered]
    return is_selected


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each feature's toxic rate against the base rate."""
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    base_rate = prior_odds / (1 + prior_odds)
    clean_rate = np.where(clean_counts > 0, 1 - toxic_rate, 1)
    ratio = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        clean_rate / (1 - base_rate)
    )
    return ratio * ((toxic_counts >= _MIN_DOCUMENTS) & (toxic_rate > base_rate))
