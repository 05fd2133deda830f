"""NumPy training and inference for a character-level bidirectional LSTM with a linear-chain CRF.

Per-timestep arrays have shape (feature, direction, sequence), so a single matrix multiplication
covers both directions of a whole batch, and each gate is a contiguous slice of the result.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import Self

import numpy as np

# Each ASCII character has its own symbol; all other characters map to the last one.
N_SYMBOLS = 129

_FLOAT = np.float32


@dataclass(frozen=True)
class BiLstmCrf:
    """A BiLSTM-CRF model and its weights.

    Attributes:
        embedding: Shape (features, symbols).
        gates: Shape (2, 4 * hidden, features + hidden + 1): input, forget, output and candidate.
        emission: Shape (2, tags, hidden + 1).
        transition: Shape (tags, tags): the score of moving from the row tag to the column tag.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def initial(
        cls, n_tags: int, features: int, hidden: int, rng: np.random.Generator
    ) -> Self:
        """Initialise a model with random weights and a positive forget gate bias."""
        gates = rng.normal(0, 0.2, (2, 4 * hidden, features + hidden + 1))
        gates[:, hidden : 2 * hidden, -1] += 1
        weights = (
            rng.normal(0, 0.3, (features, N_SYMBOLS)),
            gates,
            rng.normal(0, 0.2, (2, n_tags, hidden + 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(_FLOAT) for array in weights))

    def scores(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return tag scores (position, tag, sequence), excluding `margin` symbols at each end."""
        n_steps = len(symbols) - margin
        features = len(self.embedding)
        scores = np.zeros(
            (n_steps - margin, len(self.transition), symbols.shape[1]), self.gates.dtype
        )
        steps = self._run(
            np.stack([symbols[:n_steps], symbols[::-1][:n_steps]], axis=1)
        )
        for t, (state, *_) in enumerate(islice(steps, margin, None)):
            forward, backward = self.emission @ _by_direction(state[features:])
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Self]:
        """Compute the per-symbol loss and its gradient using backpropagation through time."""
        features = len(self.embedding)
        hidden = self.emission.shape[2] - 1
        inputs = np.stack([symbols, symbols[::-1]], axis=1)
        activations = [(state.copy(), *rest) for state, *rest in self._run(inputs)]
        states = np.array([_by_direction(state) for state, *_ in activations])
        outputs = states[:, :, features:].copy()
        emissions = self.emission @ outputs
        loss, d_scores, d_transition = _loss_and_gradients(
            emissions[:, 0] + emissions[::-1, 1], self.transition, tags
        )

        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(states.dtype)
        d_outputs = self.emission[:, :, :hidden].mT @ d_scores
        d_gates = np.empty((len(symbols), 4 * hidden, *inputs.shape[1:]), states.dtype)
        recurrent = np.ascontiguousarray(self.gates[:, :, features:-1].mT)
        d_hidden_next = d_cell = 0
        for t, (_, gates, prev_cell, tanh_cell) in reversed(
            list(enumerate(activations))
        ):
            input_gate, forget_gate, output_gate, candidate = gates
            d_gates_t = d_gates[t].reshape(gates.shape)
            d_hidden = np.ascontiguousarray(_by_direction(d_hidden_next + d_outputs[t]))
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
            np.multiply(d_cell, candidate, out=d_gates_t[0])
            np.multiply(d_cell, prev_cell, out=d_gates_t[1])
            np.multiply(d_hidden, tanh_cell, out=d_gates_t[2])
            np.multiply(
                d_cell * input_gate, 1 - candidate * candidate, out=d_gates_t[3]
            )
            d_gates_t[:3] *= 2 * gates[:3] * (1 - gates[:3])
            d_hidden_next = recurrent @ _by_direction(d_gates[t])
            d_cell = d_cell * forget_gate

        # Rebuild each timestep's input: its own symbol and the previous timestep's output.
        states[0, :, features:-1], states[1:, :, features:] = 0, outputs[:-1]
        d_gates = d_gates.swapaxes(1, 2)
        d_inputs = np.moveaxis(self.gates[:, :, :features].mT @ d_gates, 2, 0)
        return loss, type(self)(
            np.array(
                [
                    np.bincount(inputs.ravel(), row.ravel(), N_SYMBOLS)
                    for row in d_inputs
                ]
            ),
            (d_gates @ states.mT).sum(axis=0),
            (d_scores @ outputs.mT).sum(axis=0),
            d_transition,
        )

    def fit(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.03,
    ) -> Self:
        """Train on (symbols, tags) batches using Adam, decaying the learning rate towards zero."""
        weights = astuple(self)
        model = type(self)(*weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            _, grads = model.gradient(*next(batches))
            bias_correction = (1 - 0.98**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                learning_rate * min(1, 2 * (1 - step / (steps + 1))) * bias_correction
            )
            for param, grad, first_moment, second_moment in zip(
                weights, astuple(grads), first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.02 * (grad * grad - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            # Clamp transition scores to at most 0 to keep the decoder's pruning bound tight.
            np.minimum(model.transition, 0, out=model.transition)
        return model

    def _run(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the LSTM, yielding the state, gates, previous cell and tanh(cell) per timestep.

        The state holds the embedding, output and a bias input of 1, and is overwritten each step.
        """
        features = len(self.embedding)
        hidden = self.emission.shape[2] - 1
        state = np.zeros((features + hidden + 1, *symbols.shape[1:]), self.gates.dtype)
        state[-1] = 1
        cell = np.zeros_like(state[features:-1])
        for step_symbols in symbols:
            self.embedding.take(step_symbols, axis=1, out=state[:features], mode="clip")
            gates = np.empty((4, *cell.shape), state.dtype)
            stacked = gates.reshape(-1, *step_symbols.shape)
            np.matmul(self.gates, _by_direction(state), out=_by_direction(stacked))
            np.tanh(gates, out=gates)
            sigmoids = gates[:3]
            sigmoids *= 0.5
            sigmoids += 0.5
            input_gate, forget_gate, output_gate, candidate = gates
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=state[features:-1])
            yield state, gates, prev_cell, tanh_cell


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Run batched Viterbi decoding on the segments of `scores` (position, tag) given by `bounds`.

    Each segment is assumed to be preceded and followed by tag 0.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best = scores[starts] + transition[0]
    backpointers = np.zeros(scores.shape, np.int8)
    for step, n_active in enumerate(active_counts[1:], start=1):
        positions = starts[:n_active] + step
        candidates = best[:n_active, :, None] + transition
        backpointers[positions] = candidates.argmax(axis=1)
        best[:n_active] = candidates.max(axis=1) + scores[positions]
    tags = np.empty(len(scores), np.int8)
    current = (best + transition[:, 0]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        tags[positions] = current[:n_active]
        current[:n_active] = backpointers[positions, current[:n_active]]
    return tags


def _by_direction(array: np.ndarray) -> np.ndarray:
    return array.swapaxes(0, 1)


def _loss_and_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its gradients using the scaled forward-backward algorithm.

    The loss is the CRF negative log-likelihood plus a per-position cross-entropy term. That term
    makes emission scores confident without the transitions, which shrinks the decoding search.
    """
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    potentials = np.exp(scores)
    exp_transition = np.exp(transition.astype(np.float64))
    local_totals = potentials.sum(axis=1, keepdims=True)
    local_probs = potentials / local_totals
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(local_totals)
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transition.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    potentials /= scales
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transition @ (potentials[t] * backward[t])

    gold = (tags[:, None] == np.arange(len(transition))[:, None]).astype(np.float64)
    gold_transitions = (gold[:-1] @ gold[1:].mT).sum(axis=0)
    expected_transitions = exp_transition * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    gold_score = 2 * np.vdot(gold, scores) + np.vdot(gold_transitions, transition)
    loss = np.log(scales * local_totals).sum() - gold_score
    d_scores = forward * backward + local_probs - 2 * gold
    return (
        loss / tags.size,
        d_scores / tags.size,
        (expected_transitions - gold_transitions) / tags.size,
    )
