"""A gated recurrent network over symbols, trained by backpropagation through time.

Arrays of states have time as their first axis and sequences as their second.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def squash(x: np.ndarray) -> np.ndarray:
    """``x / (1 + |x|)``, from -1 to 1: much cheaper than the hyperbolic tangent."""
    return x / (1 + np.abs(x))


def slope(y: np.ndarray) -> np.ndarray:
    """The slope of ``squash`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


def softmax(x: np.ndarray) -> np.ndarray:
    """Along the last axis."""
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sum_rows(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each group ``0 .. n - 1``."""
    out = np.zeros((n, rows.shape[1]), dtype=rows.dtype)
    order = np.argsort(groups, kind="stable")
    there, first = np.unique(groups[order], return_index=True)
    out[there] = np.add.reduceat(rows[order], first, axis=0)
    return out


@dataclass
class Gru:
    """Both parameters have three layers: for the update gate, the reset gate and
    the new content. ``inputs`` has a row per symbol in each, ``states`` a
    matrix that is multiplied with the last state."""

    inputs: np.ndarray
    states: np.ndarray

    @classmethod
    def random(cls, symbols: int, size: int, random: np.random.Generator) -> Gru:
        draw = lambda n: random.normal(0, size**-0.5, (3, n, size)).astype(np.float32)
        return cls(draw(symbols), draw(size))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.states]

    def run(self, x: np.ndarray, h: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the symbols ``x`` (time, sequence), starting from
        ``h``. What training needs is appended to ``keep``."""
        out = np.empty((*x.shape, h.shape[1]), dtype=np.float32)
        for t, symbols in enumerate(x.astype(np.intp)):
            a, b = self.inputs.take(symbols, axis=1), np.matmul(h, self.states)
            update, reset = gates = squash(a[:2] + b[:2]) * np.float32(0.5) + np.float32(0.5)
            content = squash(a[2] + reset * b[2])
            if keep is not None:
                keep.append((h, gates, b[2], content))
            h = h + update * (content - h)
            out[t] = h
        return out

    def gradients(self, x: np.ndarray, kept: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters, from those of the states that ``run`` returned."""
        d_inputs = np.empty((*x.shape, 3, d_out.shape[-1]), dtype=np.float32)
        d_states = np.zeros_like(self.states)
        d_h = np.zeros_like(d_out[0])
        for t in range(len(x) - 1, -1, -1):
            h, gates, b, content = kept[t]
            update, reset = gates
            d_h = d_h + d_out[t]
            d_new = d_h * update * slope(content)
            d_update, d_reset = np.stack([d_h * (content - h), d_new * b]) * slope(2 * gates - 1) * np.float32(0.5)
            d_inputs[t] = np.stack([d_update, d_reset, d_new], axis=1)
            d_b = np.stack([d_update, d_reset, d_new * reset])
            d_states += np.matmul(h.T, d_b)
            d_h = d_h * (1 - update) + np.matmul(d_b, self.states.transpose(0, 2, 1)).sum(axis=0)
        rows = sum_rows(d_inputs.reshape(x.size, -1), x.reshape(-1), self.inputs.shape[1])
        return [rows.reshape(len(rows), 3, -1).transpose(1, 0, 2), d_states]


class Adam:
    """Adaptive steps for a list of parameters, which are changed in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in gradients))
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            g = g * min(1.0, 1.0 / (size + 1e-9))
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= self.rate * m / (1 - 0.9**self.step) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-7)
