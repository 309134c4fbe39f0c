"""A small bidirectional LSTM in numpy that labels every step of a sequence with 0 or 1."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random start values; the last row of each matrix is the bias."""
    shape = (inputs + hidden + 1, 4 * hidden)
    return {"forward": rng.normal(0, 0.2, shape), "backward": rng.normal(0, 0.2, shape),
            "out": rng.normal(0, 0.2, 2 * hidden + 1)}


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence backwards, with its padding still at the end; undoes itself."""
    steps = np.arange(x.shape[1])
    at = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, at[:, :, None], 1)


def _run(w: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of all steps, and what the gradient needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((len(x), size))
    states, kept = np.empty((*x.shape[:2], size)), []
    for t in range(x.shape[1]):
        xh = np.concatenate((x[:, t], h), 1)
        z = xh @ w[:-1] + w[-1]
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before, c = c, f * c + i * new
        h = o * np.tanh(c)
        states[:, t] = h
        kept.append((xh, i, f, o, new, before, c))
    return states, kept


def _gradient(w: np.ndarray, kept: list, d_states: np.ndarray) -> np.ndarray:
    """Gradient of the weights by backpropagation through time."""
    size, total = w.shape[1] // 4, np.zeros_like(w)
    dh = dc = np.zeros((len(d_states), size))
    for t in range(len(kept) - 1, -1, -1):
        xh, i, f, o, new, before, c = kept[t]
        dh = dh + d_states[:, t]
        tanh_c = np.tanh(c)
        dc = dc + dh * o * (1 - tanh_c ** 2)
        dz = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f),
                             dh * tanh_c * o * (1 - o), dc * i * (1 - new ** 2)), 1)
        total[:-1] += xh.T @ dz
        total[-1] += dz.sum(0)
        dh, dc = (dz @ w[:-1].T)[:, -size:], dc * f
    return total


def _pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    x = np.zeros((len(sequences), lengths.max(), sequences[0].shape[1]))
    for row, s in zip(x, sequences, strict=True):
        row[:len(s)] = s
    return x, lengths


def probabilities(w: Weights, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each non-empty sequence of input vectors, the probability of 1 at every step."""
    x, lengths = _pad(sequences)
    ahead = _run(w["forward"], x)[0]
    back = _reversed(_run(w["backward"], _reversed(x, lengths))[0], lengths)
    p = _sigmoid(np.concatenate((ahead, back), 2) @ w["out"][:-1] + w["out"][-1])
    return [row[:n] for row, n in zip(p, lengths, strict=True)]


def train(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, updates: int = 450,
          batch: int = 32, rate: float = 0.01, seed: int = 3) -> Weights:
    """Fit by Adam on random batches; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    w = new_weights(sequences[0].shape[1], hidden, rng)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, updates + 1):
        chosen = rng.integers(0, len(sequences), batch)
        x, lengths = _pad([sequences[i] for i in chosen])
        y = _pad([labels[i][:, None] for i in chosen])[0][:, :, 0]
        ahead, kept_ahead = _run(w["forward"], x)
        back, kept_back = _run(w["backward"], _reversed(x, lengths))
        states = np.concatenate((ahead, _reversed(back, lengths)), 2)
        wrong = _sigmoid(states @ w["out"][:-1] + w["out"][-1]) - y
        wrong *= (np.arange(x.shape[1]) < lengths[:, None]) / lengths.sum()
        d_states = wrong[:, :, None] * w["out"][:-1]
        grad = {"out": np.append(np.einsum("bt,bth->h", wrong, states), wrong.sum()),
                "forward": _gradient(w["forward"], kept_ahead, d_states[:, :, :hidden]),
                "backward": _gradient(w["backward"], kept_back, _reversed(d_states[:, :, hidden:], lengths))}
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return w
