"""A small convolutional network over bytes, in numpy.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; the
largest response of each filter in a window feeds a softmax.  Only the winning
positions receive gradients, so training is cheap, and for prediction pairs of
neighbouring filter taps are looked up in one table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
#: Filter widths; even, because taps are looked up in pairs.
WIDTHS = (2, 4)
FILTERS = 16
#: Windows that are evaluated together; bounds working memory.
BATCH = 256


def text_windows(text: str, stride: int = WINDOW) -> np.ndarray:
    """All of ``text`` in UTF-8 as rows of ``WINDOW`` bytes, a new one every ``stride``; zeros fill the last."""
    raw = np.frombuffer(text.encode(), np.uint8)
    rows = max(1, -(-(len(raw) - WINDOW) // stride) + 1)
    padded = np.zeros((rows - 1) * stride + WINDOW, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::stride]


def sample_windows(text: str, count: int) -> np.ndarray:
    """``count`` windows spread evenly over ``text``."""
    rows = text_windows(text)
    return rows[np.linspace(0, len(rows) - 1, count).astype(int)]


@dataclass
class ByteCNN:
    """``taps[w][j]`` holds each filter's weight for a byte at offset j; ``dense`` weighs the pooled responses."""

    taps: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, one table for each two taps, indexed by both bytes."""
        return [[(taps[j][:, None] + taps[j + 1][None]).reshape(65536, -1)
                 for j in range(0, len(taps), 2)] for taps in self.taps]

    def log_probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Log-probability of each class for each window."""
        out = []
        for i in range(0, len(windows), BATCH):
            part = windows[i:i + BATCH].astype(np.int64)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            pooled = []
            for width in tables:
                length = pairs.shape[1] - 2 * (len(width) - 1)
                response = width[0][pairs[:, :length]]
                for j, table in enumerate(width[1:], 1):
                    response += table[pairs[:, 2 * j:2 * j + length]]
                pooled.append(response.max(axis=1))
            out.append(log_softmax(np.tanh(np.hstack(pooled)) @ self.dense + self.bias))
        return np.vstack(out)

    def text_probabilities(self, texts: list[str], tables: list[list[np.ndarray]],
                           stride: int = WINDOW) -> np.ndarray:
        """Class probabilities of each whole text, from the mean log-probability of its windows."""
        rows = [text_windows(t, stride) for t in texts]
        counts = np.array([len(r) for r in rows])
        each = self.log_probabilities(np.vstack(rows), tables)
        mean = np.add.reduceat(each, np.cumsum(counts) - counts) / counts[:, None]
        return np.exp(log_softmax(mean))


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 2500,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteCNN:
    """Fit the network to ``windows`` and their class numbers with Adam."""
    rng = np.random.default_rng(seed)
    taps = [rng.normal(0, 0.3 / w ** 0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = np.zeros((FILTERS * len(WIDTHS), classes), np.float32)
    bias = np.log(np.bincount(labels, minlength=classes) / len(labels) + 1e-6).astype(np.float32)
    weights = [*taps, dense, bias]
    dense += rng.normal(0, 0.1, dense.shape)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    filters = np.arange(FILTERS)
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        x, y = windows[chosen], labels[chosen]
        pooled, won = [], []
        for t in taps:
            length = x.shape[1] - len(t) + 1
            response = t[0][x[:, :length]]
            for j in range(1, len(t)):
                response += t[j][x[:, j:j + length]]
            at = response.argmax(axis=1)
            won.append(at)
            pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        hidden = np.tanh(np.hstack(pooled))
        error = np.exp(log_softmax(hidden @ dense + bias))
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ dense.T) * (1 - hidden ** 2)
        grads = []
        for k, t in enumerate(taps):
            grad = np.zeros_like(t)
            for j in range(len(t)):
                byte = np.take_along_axis(x, won[k] + j, axis=1)
                np.add.at(grad[j], (byte, filters), back[:, k * FILTERS:(k + 1) * FILTERS])
            grads.append(grad)
        grads += [hidden.T @ error, error.sum(axis=0)]
        speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return ByteCNN(taps, dense, bias)
