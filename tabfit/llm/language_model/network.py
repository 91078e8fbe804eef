"""A gated recurrent unit (GRU) network (Cho et al., 2014) for next-symbol prediction.

The class-factored softmax predicts the symbol's class, then the symbol within that class, so the
cost per token is about twice the square root of the number of symbols. Documents are processed in
parallel *lanes* (the batch dimension), one window of time steps at a time, and each lane's hidden
state carries over between windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from tabfit.llm.optimizer import Adam
from tabfit.llm.texts import offsets

_TRAINING_WINDOW = 16
_WINDOWS_PER_LANE = 96
_SCORING_WINDOW = 64
_SCORING_LANES = 256
# Gradients are summed over tokens, so this epsilon damps the Adam updates for rare symbols.
_EPSILON = 0.5


class Weights(NamedTuple):
    """Trainable parameters of the network.

    ``inputs`` and ``recurrent`` stack the reset gate, update gate and candidate weights. The last
    column of ``inputs``, ``classes`` and ``symbols`` is a bias. The last embedding represents the
    start-of-document token.
    """

    embeddings: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward pass activations for one window, each indexed by (step, unit, lane)."""

    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU model holding the weights, each symbol's row index and each class's start offset."""

    weights: Weights
    rows: np.ndarray
    class_starts: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, units: int, seed: int = 0) -> Self:
        """Initialize a network that approximates the unigram distribution given by ``counts``.

        Symbols are binned into classes by frequency, with smaller classes for frequent symbols.
        """
        order = np.argsort(-counts, kind="stable")
        frequency = counts[order] + 0.5
        cumulative_mass = np.cumsum(np.sqrt(frequency)) - np.sqrt(frequency)
        bins = (
            cumulative_mass / np.sqrt(frequency).sum() * np.sqrt(len(order) / 2)
        ).astype(int)
        starts = np.flatnonzero(np.diff(bins, prepend=-1))
        rng = np.random.default_rng(seed)

        def init_matrix(n_rows: int, scale: float, *bias: np.ndarray) -> np.ndarray:
            noise = rng.normal(0, scale, (n_rows, units))
            return np.column_stack([noise, *bias]).astype(np.float32)

        # Spread the update gate biases so initial timescales range from one to tens of tokens.
        gate_bias = np.concatenate(
            [np.zeros(units), np.linspace(-2, 3, units), np.zeros(units)]
        )
        weights = Weights(
            init_matrix(len(order) + 1, 0.1),
            init_matrix(3 * units, units**-0.5, gate_bias),
            init_matrix(3 * units, units**-0.5 / 2),
            init_matrix(len(starts), 0.05, np.log(np.add.reduceat(frequency, starts))),
            init_matrix(len(order), 0.05, np.log(frequency)),
        )
        return cls(
            weights, np.argsort(order).astype(np.uint16), np.append(starts, len(order))
        )

    def trained(
        self, chunks: Iterable[Sequence[np.ndarray]], lr: float
    ) -> tuple[Self, int]:
        """Return a copy trained by truncated backpropagation through time, and the token count."""
        network = replace(
            self, weights=Weights(*(array.copy() for array in self.weights))
        )
        optimizer = Adam(network.weights, _EPSILON)
        learning_rates = Weights(lr, lr / 5, lr / 5, lr / 5, lr)
        n_tokens = 0
        for documents in chunks:
            state = 0.0
            for input_ids, target_ids, mask in self._training_windows(documents):
                gradients, state = network.gradients(input_ids, target_ids, mask, state)
                optimizer.step(gradients, learning_rates)
            n_tokens += sum(map(len, documents))
        return network, n_tokens

    def log_likelihoods(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log likelihood of each symbol sequence, which must be non-empty."""
        input_ids, target_ids, starts = self._stream(documents)
        lengths = np.diff(starts)
        totals = np.zeros(len(documents))
        by_length = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(documents), _SCORING_LANES):
            lanes = by_length[batch_start : batch_start + _SCORING_LANES]
            state = np.zeros((self._units, len(lanes)), np.float32)
            for offset in range(0, lengths[lanes[0]], _SCORING_WINDOW):
                lanes = lanes[lengths[lanes] > offset]
                steps = np.arange(offset, offset + _SCORING_WINDOW)[:, np.newaxis]
                mask = steps < lengths[lanes]
                positions = (starts[lanes] + steps) * mask
                states = self._run(input_ids[positions], state[:, : len(lanes)]).states
                state = states[-1]
                hidden = _gather_token_states(states, mask)
                log_probs = self._log_probabilities(hidden, target_ids[positions[mask]])
                totals[lanes] += np.bincount(mask.nonzero()[1], log_probs, len(lanes))
        return totals

    def gradients(
        self,
        input_ids: np.ndarray,
        target_ids: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's negative log likelihood and its final hidden state."""
        weights, units = self.weights, self._units
        cache = self._run(input_ids, state)
        grads = Weights(*(np.zeros_like(array) for array in weights))
        hidden = _gather_token_states(cache.states, mask)
        d_hidden = np.zeros_like(hidden)
        for layer, rows, tokens, targets in self._softmaxes(target_ids[mask]):
            layer_weights = getattr(weights, layer)[rows]
            layer_inputs = hidden[tokens]
            d_logits = _shifted_logits(layer_weights, layer_inputs)
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[targets, np.arange(len(targets))] -= 1
            getattr(grads, layer)[rows] = d_logits @ layer_inputs
            d_hidden[tokens] += d_logits.T @ layer_weights

        d_output = np.zeros_like(cache.states)
        d_output.mT[mask] = d_hidden[:, :units]
        d_inputs, d_recurrent = self._back_through_time(cache, d_output, input_ids)
        grads.inputs[:] = (d_inputs @ cache.embedded.mT).sum(axis=0)
        grads.recurrent[:] = (d_recurrent @ cache.before.mT).sum(axis=0)
        d_embedded = (
            (weights.inputs[:, :units].T @ d_inputs)
            .transpose(1, 0, 2)
            .reshape(units, -1)
        )
        flat_ids = input_ids.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded):
            grads.embeddings[:, unit] = np.bincount(
                flat_ids, values, len(weights.embeddings)
            )
        return grads, cache.states[-1]

    @property
    def _units(self) -> int:
        return self.weights.embeddings.shape[1]

    def _stream(
        self, documents: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate documents into input and target row indices, plus document offsets."""
        target_ids = self.rows[np.concatenate(documents)]
        starts = offsets(list(map(len, documents)))
        input_ids = np.roll(target_ids, 1)
        input_ids[starts[:-1]] = len(self.rows)
        return input_ids, target_ids, starts

    def _training_windows(self, documents: Sequence[np.ndarray]) -> Iterator[tuple]:
        input_ids, target_ids, _ = self._stream(documents)
        n_lanes = -(-len(target_ids) // (_TRAINING_WINDOW * _WINDOWS_PER_LANE))
        seq_len = -(-len(target_ids) // n_lanes)
        for offset in range(0, seq_len, _TRAINING_WINDOW):
            steps = np.arange(offset, min(offset + _TRAINING_WINDOW, seq_len))[
                :, np.newaxis
            ]
            positions = np.arange(n_lanes) * seq_len + steps
            mask = positions < len(target_ids)
            yield input_ids[positions * mask], target_ids[positions * mask], mask

    def _run(self, input_ids: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, units = self.weights, self._units
        embedded = np.ones(
            (len(input_ids), units + 1, input_ids.shape[1]), weights.inputs.dtype
        )
        embedded[:, :units] = weights.embeddings.take(input_ids, axis=0).mT
        gates = weights.inputs @ embedded
        carry_mask = (input_ids != len(self.rows)).astype(gates.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty(
            (2, len(input_ids), units, input_ids.shape[1]), gates.dtype
        )
        with np.errstate(over="ignore"):
            for step, gate in enumerate(gates):
                state = np.multiply(state, carry_mask[step], out=prev_states[step])
                hidden_proj = np.matmul(
                    weights.recurrent, state, out=hidden_projs[step]
                )
                reset_update, candidate = gate[: 2 * units], gate[2 * units :]
                reset_update += hidden_proj[: 2 * units]
                np.divide(1, 1 + np.exp(-reset_update), out=reset_update)
                candidate += gate[:units] * hidden_proj[2 * units :]
                np.tanh(candidate, out=candidate)
                state = np.add(
                    candidate,
                    reset_update[units:] * (state - candidate),
                    out=states[step],
                )
        return _ForwardCache(
            embedded, prev_states, hidden_projs[:, 2 * units :], gates, states
        )

    def _back_through_time(
        self, cache: _ForwardCache, d_output: np.ndarray, input_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the gates' input and recurrent projections."""
        reset, update, candidate = np.split(cache.gates, 3, axis=1)
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * cache.recalled * reset * (1 - reset)
        d_update = (cache.before - candidate) * update * (1 - update)
        d_recurrent = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
        carry_mask = (input_ids != len(self.rows)).astype(reset.dtype)
        d_state = 0.0
        for step in reversed(range(len(input_ids))):
            d_state = d_state + d_output[step]
            d_candidate[step] *= d_state
            d_recurrent[step] *= d_state
            d_via_gates = self.weights.recurrent.T @ d_recurrent[step].reshape(
                -1, d_state.shape[1]
            )
            d_state = (d_state * update[step] + d_via_gates) * carry_mask[step]
        d_inputs = d_recurrent.copy()
        d_inputs[:, 2] = d_candidate
        return d_inputs.reshape(cache.gates.shape), d_recurrent.reshape(
            cache.gates.shape
        )

    def _log_probabilities(
        self, hidden: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        log_probs = np.zeros(len(target_ids))
        for layer, rows, tokens, targets in self._softmaxes(target_ids):
            logits = _shifted_logits(getattr(self.weights, layer)[rows], hidden[tokens])
            target_logits = logits[targets, np.arange(len(targets))]
            log_probs[tokens] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _softmaxes(self, target_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the layer name, weight rows, token indices and targets of each required softmax."""
        sizes = np.diff(self.class_starts)
        classes = np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes)[target_ids]
        yield "classes", slice(None), slice(None), classes
        order = np.argsort(classes, kind="stable")
        bounds = offsets(np.bincount(classes, minlength=len(sizes))).tolist()
        starts = self.class_starts.tolist()
        for class_id in np.flatnonzero(np.diff(bounds)).tolist():
            tokens = order[bounds[class_id] : bounds[class_id + 1]]
            rows = slice(starts[class_id], starts[class_id + 1])
            yield "symbols", rows, tokens, target_ids[tokens] - rows.start


def _gather_token_states(states: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one hidden state row per non-padding token, with a 1 appended for the bias."""
    hidden = np.ones((*mask.shape, states.shape[1] + 1), states.dtype)
    hidden[:, :, :-1] = states.mT
    return hidden.reshape(mask.size, -1).compress(mask.ravel(), axis=0)


def _shifted_logits(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    logits = weights @ hidden.T
    logits -= logits.max(axis=0)
    return logits
