"""A linear-chain conditional random field with two tags, clean (0) and toxic (1).

Sequences are concatenated into flat arrays. With two tags, each forward or backward message is a
scalar (the odds of the toxic tag) and each step is a 2x2 matrix. Multiplying these blockwise lets
NumPy vectorize across blocks, and gives exact marginals for sequences of any length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabfit.llm.optimizer import Adam
from tabfit.llm.toxicity.features import FEATURE_BITS, Features

_BLOCK_SIZE = 64
_MAX_EMISSION = 30.0
_DEFAULT_TOXIC_BIAS = -4.0


class Marginals(NamedTuple):
    """Each token's marginal probability of being toxic, with its forward and backward odds.

    Forward odds use only the preceding context and backward odds only the following context.
    Both include the token's own emission.
    """

    toxic: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature weights and bias for the toxic tag, and tag transition weights."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: Features, is_start: np.ndarray) -> Marginals:
        """Run forward-backward inference. ``is_start`` marks the first token of each sequence."""
        scores = np.bincount(
            features.tokens, self.weights[features.features], len(is_start)
        )
        emissions = np.exp(np.clip(scores + self.bias, -_MAX_EMISSION, _MAX_EMISSION))
        exp_transitions = np.exp(self.transitions)
        forward = _forward_odds(emissions, is_start, exp_transitions)
        backward = _forward_odds(
            emissions[::-1], np.roll(is_start, -1)[::-1], exp_transitions.T
        )[::-1]
        joint = forward * backward
        return Marginals(joint / (joint + emissions), forward, backward)


def fit_crf(
    features: Features,
    is_start: np.ndarray,
    tags: np.ndarray,
    l2: float = 0.1,
    steps: int = 60,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Adam."""
    active_ids, compact_ids = np.unique(features.features, return_inverse=True)
    features = Features(features.tokens, compact_ids)
    crf = Crf(
        np.zeros(len(active_ids)), np.array(_DEFAULT_TOXIC_BIAS), np.zeros((2, 2))
    )
    next_tokens = np.flatnonzero(~is_start)
    observed = np.bincount(
        2 * tags[next_tokens - 1] + tags[next_tokens], minlength=4
    ).reshape(2, 2)
    # A large epsilon damps the updates for the many features with near-zero gradients.
    optimizer = Adam([crf.weights, crf.bias, crf.transitions], epsilon=0.1)
    for step in range(steps if len(tags) else 0):
        marginals = crf.marginals(features, is_start)
        errors = marginals.toxic - tags
        gradients = [
            np.bincount(compact_ids, errors[features.tokens], len(active_ids))
            + l2 * crf.weights,
            errors.sum(),
            _expected_transitions(crf, marginals, next_tokens)
            - observed
            + l2 * crf.transitions,
        ]
        learning_rate = 1 - step / steps
        optimizer.step(
            gradients, [learning_rate, learning_rate / 4, learning_rate / 20]
        )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[active_ids] = crf.weights
    return Crf(weights, crf.bias, crf.transitions)


def _expected_transitions(
    crf: Crf, marginals: Marginals, next_tokens: np.ndarray
) -> np.ndarray:
    exp_transitions = np.exp(crf.transitions)
    alpha = np.stack([np.ones(len(next_tokens)), marginals.forward[next_tokens - 1]])
    beta = np.stack([np.ones(len(next_tokens)), marginals.backward[next_tokens]])
    return exp_transitions * (
        alpha / (alpha * (exp_transitions @ beta)).sum(axis=0) @ beta.T
    )


def _forward_odds(
    emissions: np.ndarray, is_start: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Return the odds that each token is toxic, given its sequence up to and including it."""
    n_tokens = len(emissions)
    emissions, is_start = (
        np.pad(values, (0, -n_tokens % _BLOCK_SIZE), constant_values=1)
        .reshape(-1, _BLOCK_SIZE)
        .T.copy()
        for values in (emissions, is_start)
    )
    # Forward weight of each tag at each token, conditioned on the tag preceding the token's block.
    clean, toxic = np.empty((2, _BLOCK_SIZE, 2, emissions.shape[1]))
    prev_clean, prev_toxic = np.eye(2)[:, :, np.newaxis].repeat(
        emissions.shape[1], axis=2
    )
    for i in range(_BLOCK_SIZE):
        curr_clean = (
            exp_transitions[0, 0] * prev_clean + exp_transitions[1, 0] * prev_toxic
        )
        curr_toxic = (
            exp_transitions[0, 1] * prev_clean + exp_transitions[1, 1] * prev_toxic
        )
        reset_blocks = np.flatnonzero(is_start[i])
        curr_clean[:, reset_blocks] = curr_toxic[:, reset_blocks] = 1
        scale = 1 / curr_clean[0]
        prev_clean = np.multiply(curr_clean, scale, out=clean[i])
        prev_toxic = np.multiply(curr_toxic, scale * emissions[i], out=toxic[i])

    incoming_odds, odds = [], 0.0
    for a, b, c, d in zip(*toxic[-1].tolist(), *clean[-1].tolist()):
        incoming_odds.append(odds)
        odds = (a + b * odds) / (c + d * odds)
    incoming_odds = np.array(incoming_odds)
    result = (toxic[:, 0] + toxic[:, 1] * incoming_odds) / (
        clean[:, 0] + clean[:, 1] * incoming_odds
    )
    return result.T.ravel()[:n_tokens]
