"""A gated recurrent layer in numpy, with backpropagation and the Adam optimiser."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(x: np.ndarray, h: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state from the projected input ``x`` and the state ``h``, with the gates."""
    size = h.shape[1]
    a = h @ weights
    gates = sigmoid(x[:, :2 * size] + a[:, :2 * size])
    z, r = gates[:, :size], gates[:, size:]
    c = np.tanh(x[:, 2 * size:] + r * a[:, 2 * size:])
    return h + z * (c - h), z, r, c, a[:, 2 * size:]


def forward(x: np.ndarray, keep: np.ndarray, h: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of ``x`` (steps, rows, 3 x size); where ``keep`` is 0 a step starts from a zero state."""
    states, trace = np.empty((*x.shape[:2], h.shape[1]), np.float32), []
    for t in range(len(x)):
        start = h * keep[t][:, None]
        h, *gates = step(x[t], start, weights)
        states[t] = h
        trace.append((start, *gates))
    return states, trace


def backward(d_states: np.ndarray, keep: np.ndarray, trace: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected input and of the recurrent weights, within the given steps."""
    d_x = np.empty((*d_states.shape[:2], weights.shape[1]), np.float32)
    d_weights, d_h = np.zeros_like(weights), np.zeros_like(d_states[0])
    for t in range(len(trace) - 1, -1, -1):
        start, z, r, c, a = trace[t]
        d_h = d_h + d_states[t]
        d_z = d_h * (c - start) * z * (1 - z)
        d_c = d_h * z * (1 - c * c)
        d_r = d_c * a * r * (1 - r)
        d_x[t] = np.concatenate([d_z, d_r, d_c], axis=1)
        d_a = np.concatenate([d_z, d_r, d_c * r], axis=1)
        d_weights += start.T @ d_a
        d_h = (d_h * (1 - z) + d_a @ weights.T) * keep[t][:, None]
    return d_x, d_weights


class Adam:
    """Updates named arrays in place; of an array used by rows, only the rows with a gradient."""

    def __init__(self, arrays: dict[str, np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in arrays.items()}
        self.square = {k: np.zeros_like(v) for k, v in arrays.items()}

    def update(self, gradients: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> None:
        self.steps += 1
        rate = self.rate * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for name, gradient in gradients.items():
            rows, gradient = gradient if isinstance(gradient, tuple) else (slice(None), gradient)
            mean = self.mean[name][rows] = 0.9 * self.mean[name][rows] + 0.1 * gradient
            square = self.square[name][rows] = 0.99 * self.square[name][rows] + 0.01 * gradient * gradient
            self.arrays[name][rows] -= rate * mean / (np.sqrt(square) + 1e-6)


def by_row(rows: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sum of their gradients."""
    order = np.argsort(rows, kind="stable")
    distinct, first = np.unique(rows[order], return_index=True)
    return distinct, np.add.reduceat(gradient[order], first, axis=0)
