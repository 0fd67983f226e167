"""Gated recurrent layers and an optimiser in numpy.

Arrays run over time first, then over the sequences processed side by side.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def gru_forward(gates: np.ndarray, recurrent: np.ndarray, state: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, list]:
    """States after each step, and what the backward pass needs.

    ``gates`` (steps, sequences, 3 * width) holds the inputs' share of the
    reset, update and candidate sums; ``keep`` (steps, sequences) is 0 where
    a sequence starts anew, which clears its state before the step.
    """
    # Within a step sequences run along the last axis, so each gate is one block of memory.
    width = recurrent.shape[0]
    states, saved = np.empty((*gates.shape[:2], width), dtype=np.float32), []
    state, from_state = np.ascontiguousarray(state.T), np.ascontiguousarray(recurrent.T)
    for step, gate in enumerate(gates):
        if keep is not None:
            state = state * keep[step]
        sums, gate = from_state @ state, gate.T.copy()
        gate[: 2 * width] += sums[: 2 * width]
        reset_update, candidate, inner = _sigmoid(gate[: 2 * width]), gate[2 * width :], sums[2 * width :]
        reset, update = reset_update[:width], reset_update[width:]
        candidate += reset * inner
        np.tanh(candidate, out=candidate)
        saved.append((state, reset, update, candidate, inner))
        state = state - candidate
        state *= update
        state += candidate
        states[step] = state.T
    return states, saved


def gru_backward(d_states: np.ndarray, saved: list, recurrent: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of the recurrent weights."""
    width = recurrent.shape[0]
    d_gates = np.empty((*d_states.shape[:2], 3 * width), dtype=np.float32)
    d_recurrent = np.zeros_like(recurrent)
    gates = np.empty((3 * width, d_states.shape[1]), dtype=np.float32)
    carried = np.zeros((width, d_states.shape[1]), dtype=np.float32)
    for step in range(len(saved) - 1, -1, -1):
        state, reset, update, candidate, inner = saved[step]
        carried += d_states[step].T
        stays = 1 - update
        d_candidate = carried * stays
        d_candidate *= 1 - candidate * candidate
        through_reset = d_candidate * reset
        gates[2 * width :] = through_reset
        np.multiply(through_reset, inner, out=gates[:width])
        gates[:width] *= 1 - reset
        carried *= update
        np.multiply(carried, state - candidate, out=gates[width : 2 * width])
        gates[width : 2 * width] *= stays
        d_recurrent += state @ gates.T
        carried += recurrent @ gates
        if keep is not None:
            carried *= keep[step]
        d_gates[step] = gates.T
        d_gates[step, :, 2 * width :] = d_candidate.T
    return d_gates, d_recurrent


def sum_by_id(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in order, and for each the sum of its ``rows``."""
    if len(ids) and ids.max() < 1 << 16:
        ids = ids.astype(np.uint16)  # sorted by digits, not by comparisons
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ids) else order
    return ordered[first].astype(np.int64), np.add.reduceat(rows[order], first, axis=0) if len(ids) else rows


def sum_rows(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """An array of ``size`` rows with ``rows`` added up at their positions."""
    total = np.zeros((size, rows.shape[1]), dtype=np.float32)
    seen, sums = sum_by_id(rows, at)
    total[seen] = sums
    return total


# Values of an array that are updated together; they stay in the processor cache.
UPDATED_TOGETHER = 1 << 15


class Adam:
    """Adam updates of a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.rate, self.steps = rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray], rate: float | None = None, rows: dict[str, np.ndarray] | None = None) -> None:
        """``rows`` gives the distinct rows that a gradient is for, if not all; others stay as they are."""
        self.steps += 1
        rate = (rate or self.rate) * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            at = (rows or {}).get(name)
            block = max(UPDATED_TOGETHER // max(gradient[:1].size, 1), 1)
            for start in range(0, len(gradient), block):
                part = slice(start, start + block)
                places = part if at is None else at[part]
                mean, square, given = self.mean[name][places], self.square[name][places], gradient[part]
                change = given - mean
                change *= 0.1
                mean += change
                np.multiply(given, given, out=change)
                change -= square
                change *= 0.01
                square += change
                np.sqrt(square, out=change)
                change += 1e-8
                np.divide(mean, change, out=change)
                change *= rate
                if at is not None:
                    self.mean[name][places], self.square[name][places] = mean, square
                weights[name][places] -= change
