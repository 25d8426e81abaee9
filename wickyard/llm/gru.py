"""A GRU language model over symbols, with a class-factored softmax.

    P(symbol | history) = P(class | state) * P(symbol | class, state)

The lowest symbol ids are words, grouped into equal-sized classes. Each remaining symbol has its own class, and
the last is the end-of-document symbol. As an input it resets the hidden state, so documents can be concatenated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from math import prod
from typing import NamedTuple

import numpy as np

from wickyard.llm.batches import lengths_to_offsets

SYMBOL_DTYPE = np.dtype("<u2")

_MAX_BATCH_SEQUENCES = 512
_MIN_UPDATES = 300
_OUTPUT_BATCH_SIZE = 8192


class Weights(NamedTuple):
    """Views into a flat parameter vector. `inputs` and `recurrent` stack the update gate, reset gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


@dataclass(frozen=True)
class GruNetwork:
    """GRU hyperparameters, with training and scoring methods that operate on a flat parameter vector."""

    hidden: int = 16
    word_classes: int = 15
    class_size: int = 32
    single_classes: int = 17
    window: int = 16

    @property
    def n_words(self) -> int:
        return self.word_classes * self.class_size

    @property
    def end(self) -> int:
        return self.n_words + self.single_classes - 1

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        n_classes = self.word_classes + self.single_classes
        word_shape = self.word_classes, self.class_size
        return [
            (3, self.end + 1, hidden),
            (3, hidden, hidden),
            (n_classes, hidden),
            (n_classes,),
            (*word_shape, hidden),
            word_shape,
        ]

    def unpack(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, lengths_to_offsets([prod(shape) for shape in self._shapes()])[1:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes()))

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(
            symbols < self.n_words,
            symbols // self.class_size,
            symbols + self.word_classes - self.n_words,
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial weights that predict the unigram `frequencies` regardless of history."""
        params = np.zeros(sum(map(prod, self._shapes())), np.float32)
        weights = self.unpack(params)
        rng = np.random.default_rng(seed)
        weights.inputs[:] = rng.normal(0, 0.3, weights.inputs.shape)
        # Bias the update gates from open to nearly closed, so the model starts with short- and long-term memory.
        weights.inputs[0] += np.linspace(1, -4, self.hidden)
        weights.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(self.hidden), weights.recurrent.shape
        )
        weights.class_bias[:] = np.log(
            np.bincount(self.class_of(np.arange(self.end + 1)), frequencies)
        )
        weights.word_bias[:] = np.log(frequencies[: self.n_words]).reshape(
            weights.word_bias.shape
        )
        return params

    def train(
        self, params: np.ndarray, symbols: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Train for one epoch on concatenated documents, using truncated backpropagation through time and Adam.

        The input is split into a batch of parallel sequences. The hidden state carries over between windows,
        but gradients do not.
        """
        batch_size = int(
            np.clip(
                len(symbols) // (self.window * _MIN_UPDATES), 1, _MAX_BATCH_SEQUENCES
            )
        )
        steps = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, steps)).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        params, first_moment, second_moment = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        state = np.zeros((batch_size, self.hidden), params.dtype)
        for iteration, start in enumerate(range(0, steps, self.window), 1):
            window = slice(start, start + self.window)
            gradient, state = self.gradient(
                params, state, inputs[window], targets[window]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - start / steps)
                * (1 - 0.99**iteration) ** 0.5
                / (1 - 0.9**iteration)
            )
            params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        return params

    def gradient(
        self,
        params: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean negative log-likelihood of a (steps, batch) window, and the final state."""
        weights = self.unpack(params)
        flat_grad = np.zeros_like(params)
        grads = self.unpack(flat_grad)
        cache = []
        states = []
        end_mask = inputs == self.end
        for symbols, is_end in zip(inputs, end_mask):
            prev_state = state.copy()
            prev_state[is_end] = 0
            state, *activations = _step(weights, prev_state, symbols)
            cache.append((prev_state, *activations))
            states.append(state)

        _, d_states = self._log_probabilities(
            weights, np.concatenate(states), targets.ravel(), grads
        )
        d_states = d_states.reshape(*targets.shape, self.hidden)
        d_inputs = np.empty((3, *d_states.shape), params.dtype)
        d_gates = np.stack([state] * 3)
        d_prev_state = 0
        recurrent_transposed = weights.recurrent.transpose(0, 2, 1).copy()
        for t, (prev_state, update, reset, candidate, gated_hidden, delta) in reversed(
            list(enumerate(cache))
        ):
            d_output = d_states[t] + d_prev_state
            d_tanh_output = d_output * update
            d_prev_state = d_output - d_tanh_output
            d_candidate = np.multiply(
                d_tanh_output, 1 - candidate * candidate, out=d_inputs[2, t]
            )
            np.multiply(d_prev_state, delta, out=d_gates[0])
            np.multiply(d_candidate, reset, out=d_gates[2])
            np.multiply(d_candidate - d_gates[2], gated_hidden, out=d_gates[1])
            d_inputs[:2, t] = d_gates[:2]
            grads.recurrent[:] += prev_state.T @ d_gates
            for gate_contribution in d_gates @ recurrent_transposed:
                d_prev_state += gate_contribution
            d_prev_state[end_mask[t]] = 0

        order = np.argsort(inputs, axis=None, kind="stable")
        counts = np.bincount(inputs.ravel())
        seen_symbols = np.flatnonzero(counts)
        d_inputs_sorted = d_inputs.reshape(3, -1, self.hidden).take(order, axis=1)
        grads.inputs[:, seen_symbols] = np.add.reduceat(
            d_inputs_sorted, lengths_to_offsets(counts)[seen_symbols], axis=1
        )
        return flat_grad / targets.size, state

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each full document `symbols[offsets[i]:offsets[i + 1]]`."""
        weights = self.unpack(params)
        totals = np.zeros(len(offsets) - 1)
        for doc_indices, states, targets in self._windows(weights, symbols, offsets):
            totals += np.bincount(
                doc_indices,
                self._log_probabilities(weights, states, targets)[0],
                len(totals),
            )
        return totals

    def _windows(
        self, weights: Weights, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Iterator[np.ndarray]]:
        """Run a batched forward pass over full documents, longest first, yielding (doc indices, states, targets)."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        state = np.zeros((len(order), self.hidden), weights.inputs.dtype)
        step_symbols = np.full(len(order), self.end)
        buffer, n_buffered = [], 0
        for t, batch_size in enumerate(batch_sizes.tolist()):
            state = _step(weights, state[:batch_size], step_symbols[:batch_size])[0]
            step_symbols = symbols[starts[:batch_size] + t]
            buffer.append((order[:batch_size], state, step_symbols))
            n_buffered += batch_size
            if n_buffered >= _OUTPUT_BATCH_SIZE or t == len(batch_sizes) - 1:
                yield map(np.concatenate, zip(*buffer))
                buffer, n_buffered = [], 0

    def _log_probabilities(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability and, if `grads` is given, the loss gradient with respect to `states`.

        The loss is the summed negative log-likelihood. The output layers' gradients are written to `grads`.
        """
        classes = self.class_of(targets)
        logits = weights.classes @ states.T
        logits += weights.class_bias[:, None]
        log_probs = _log_softmax(logits, classes, as_errors=bool(grads))
        d_states = grads and _linear_backward(
            logits, states, weights.classes, grads.classes, grads.class_bias
        )

        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=self.word_classes)[: self.word_classes]
        ).tolist()
        rows = np.argsort(classes, kind="stable")[: offsets[-1]]
        class_spans = list(starmap(slice, pairwise(offsets)))
        word_states, logits = states.take(rows, axis=0), np.empty(
            (self.class_size, len(rows)), states.dtype
        )
        for span, weight, bias in zip(class_spans, weights.words, weights.word_bias):
            np.add(weight @ word_states[span].T, bias[:, None], out=logits[:, span])
        log_probs[rows] += _log_softmax(
            logits, targets[rows] % self.class_size, as_errors=bool(grads)
        )
        if grads:
            layers = zip(class_spans, weights.words, grads.words, grads.word_bias)
            d_word_states = [
                _linear_backward(logits[:, span], word_states[span], *layer)
                for span, *layer in layers
            ]
            d_states[rows] = d_states.take(rows, axis=0) + np.concatenate(d_word_states)
        return log_probs, d_states


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, as_errors: bool
) -> np.ndarray:
    """Return each column's target log-probability. Overwrites `logits`, with the loss gradient if `as_errors`."""
    flat_logits = logits.reshape(-1)
    target_idx = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = flat_logits.take(target_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if as_errors:
        logits *= 1 / sum_exp
        flat_logits[target_idx] -= 1
    return target_logits - np.log(sum_exp)


def _linear_backward(
    d_logits: np.ndarray,
    states: np.ndarray,
    weight: np.ndarray,
    d_weight: np.ndarray,
    d_bias: np.ndarray,
) -> np.ndarray:
    """Write a linear layer's weight and bias gradients in place, and return its input gradient."""
    d_weight[:], d_bias[:] = d_logits @ states, d_logits.sum(axis=1)
    return d_logits.T @ weight


def _step(
    weights: Weights, state: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state, update gate, reset gate, candidate, reset-gated hidden projection and state delta."""
    input_proj = weights.inputs.take(symbols, axis=1)
    hidden_proj = state @ weights.recurrent
    gates = input_proj[:2]
    gates += hidden_proj[:2]
    # Compute the sigmoid in place, using tanh to avoid overflow.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    update, reset, candidate = input_proj
    hidden_proj[2] *= reset
    candidate += hidden_proj[2]
    delta = np.tanh(candidate, out=candidate) - state
    delta *= update
    return state + delta, update, reset, candidate, hidden_proj[2], delta
