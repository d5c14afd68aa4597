"""A gated recurrent layer in numpy: steps, backpropagation through time, and Adam.

States and gates are kept as (units, lanes), so that each operation runs along the lanes. The
input side is a table with one row of gate inputs for each symbol.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Gru:
    """``inputs``: (symbols, 3 * units); ``recurrent``: (3 * units, units). Gates: update, reset, candidate."""

    def __init__(self, symbols: int, units: int, rng: np.random.Generator) -> None:
        self.inputs = rng.normal(0, 0.3, (symbols, 3 * units)).astype(np.float32)
        self.recurrent = rng.normal(0, units ** -0.5, (3 * units, units)).astype(np.float32)

    def step(self, given: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Next state; ``given`` are the gate inputs and is overwritten."""
        units = len(state)
        own = self.recurrent @ state
        own[: 2 * units] += given[: 2 * units]
        gates = sigmoid(own[: 2 * units])
        new = own[2 * units:]
        new *= gates[units:]
        new += given[2 * units:]
        np.tanh(new, out=new)
        change = state - new
        change *= gates[:units]
        return np.add(new, change, out=new)

    def forward(self, symbols: np.ndarray, state: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, list]:
        """States after each row of ``symbols`` (steps, lanes), and what ``backward`` needs.

        Where ``keep`` (steps, lanes) is 0, a lane starts afresh before that step.
        """
        units, states, trace = len(state), [], []
        for t, row in enumerate(symbols):
            if keep is not None:
                state = state * keep[t]
            given, own = self.inputs[row].T, self.recurrent @ state
            gates = sigmoid(given[: 2 * units] + own[: 2 * units])
            new = np.tanh(given[2 * units:] + gates[units:] * own[2 * units:])
            trace.append((state, gates[:units], gates[units:], new, own[2 * units:]))
            state = new + gates[:units] * (state - new)
            states.append(state)
        return np.array(states), trace

    def backward(self, symbols: np.ndarray, trace: list, slopes: np.ndarray, keep: np.ndarray | None = None) -> list[np.ndarray]:
        """Slopes of the loss for ``inputs`` and ``recurrent``, from those for each state."""
        back = np.zeros_like(slopes[0])
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        given = np.empty((len(symbols), symbols.shape[1], inputs.shape[1]), np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            state, update, reset, new, own = trace[t]
            back = back + slopes[t]
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (state - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            d_own = np.concatenate([d_update, d_reset, d_new * reset])
            given[t] = np.concatenate([d_update, d_reset, d_new]).T
            recurrent += d_own @ state.T
            back = back * update + self.recurrent.T @ d_own
            if keep is not None:
                back = back * keep[t]
        order = np.argsort(symbols, None, kind="stable")
        ordered = symbols.ravel()[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        inputs[ordered[starts]] = np.add.reduceat(given.reshape(-1, inputs.shape[1])[order], starts, 0)
        return [inputs, recurrent]


class Adam:
    """Updates arrays in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float) -> None:
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.means = [(np.zeros_like(a), np.zeros_like(a)) for a in arrays]

    def update(self, slopes: list[np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        size = max(1.0, float(np.sqrt(sum((s * s).sum() for s in slopes))))
        rate = scale * self.rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for array, slope, (mean, square) in zip(self.arrays, slopes, self.means):
            slope = slope / size
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            array -= rate * mean / (np.sqrt(square) + 1e-6)
