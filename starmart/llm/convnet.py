"""A small convolutional text classifier in numpy: embeddings, filters of several widths, max pooling, softmax.

Sequences lie one after another in a single stream of ids, each followed by zeros
(``padded``), so that sequences of any length are handled together.
"""

from __future__ import annotations

import numpy as np


def padded(sequences: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The stream of all sequences with ``gap`` zeros after each, and where each starts."""
    lengths = np.array([len(s) + gap for s in sequences], np.int64)
    zeros = np.zeros(gap, np.int64)
    return np.concatenate([p for s in sequences for p in (s, zeros)]), np.cumsum(lengths) - lengths


class ConvNet:
    """``ids`` below ``vocabulary`` (0 is padding); ``gap`` is the padding a sequence needs."""

    def __init__(self, vocabulary: int, classes: int, size: int = 8, filters: int = 16, widths=(2, 3, 4), seed: int = 0):
        rng = np.random.default_rng(seed)
        self.widths, self.filters, self.gap = widths, filters, max(widths)
        self.vectors = rng.normal(0, 0.5, (vocabulary, size)).astype(np.float32)
        self.vectors[0] = 0
        self.kernels = [rng.normal(0, (2 / (w * size)) ** 0.5, (w, size, filters)).astype(np.float32) for w in widths]
        self.output = np.zeros((filters * len(widths), classes))
        self.bias = np.zeros(classes)

    def tables(self) -> list[np.ndarray]:
        """What each id adds to the filters at each place, so that filtering is a sum of lookups."""
        return [np.einsum("vd,jdf->jvf", self.vectors, k, optimize=True) for k in self.kernels]

    def ends(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where each sequence's filtering stops, short of places that reach into the next one."""
        return np.append(starts[1:], len(stream)) - self.gap + 1

    def pooled(self, stream: np.ndarray, starts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """The largest response of every filter in every sequence, at least 0."""
        out, bounds = [], np.column_stack((starts, self.ends(stream, starts))).ravel()
        for width, table in zip(self.widths, tables):
            total = table[0][stream]
            for j in range(1, width):
                total[:-j] += table[j][stream[j:]]
            out.append(np.maximum(np.maximum.reduceat(total, bounds, 0)[::2], 0))
        return np.concatenate(out, 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.output + self.bias
        odds = np.exp(z - z.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def fit(self, sequences: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32,
            rate: float = 0.05, seed: int = 0) -> "ConvNet":
        """Stochastic gradient descent with a step size per weight (Adagrad)."""
        rng = np.random.default_rng(seed)
        weights = [self.vectors, *self.kernels, self.output, self.bias]
        seen = [np.full(w.shape, 1e-3, np.float32) for w in weights]

        def step(i, at, slope):
            seen[i][at] += slope * slope
            weights[i][at] -= rate * slope / np.sqrt(seen[i][at])

        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for some in (order[at:at + batch] for at in range(0, len(order), batch)):
                stream, starts = padded([sequences[i] for i in some], self.gap)
                ends = self.ends(stream, starts)
                tables, top, place = self.tables_for(stream), [], []
                for width, table in zip(self.widths, tables):
                    total = table[0].copy()
                    for j in range(1, width):
                        total[:-j] += table[j][j:]
                    at = np.stack([a + total[a:b].argmax(0) for a, b in zip(starts, ends)])
                    place.append(at)
                    top.append(np.take_along_axis(total, at, 0))
                pooled = np.maximum(np.concatenate(top, 1), 0)
                slope = self.probabilities(pooled)
                slope[np.arange(len(some)), labels[some]] -= 1
                slope /= len(some)
                back = ((slope @ self.output.T) * (pooled > 0)).astype(np.float32)
                step(len(weights) - 2, slice(None), (pooled.T @ slope).astype(np.float32))
                step(len(weights) - 1, slice(None), slope.sum(0).astype(np.float32))
                ids, moves = [], []
                for k, (width, at) in enumerate(zip(self.widths, place)):
                    g = back[:, k * self.filters:(k + 1) * self.filters]
                    change = np.zeros_like(self.kernels[k])
                    for j in range(width):
                        near = stream[np.minimum(at + j, len(stream) - 1)]
                        change[j] = np.einsum("sf,sfd->df", g, self.vectors[near])
                        ids.append(near.ravel())
                        moves.append((g[:, :, None] * self.kernels[k][j].T[None]).reshape(-1, self.vectors.shape[1]))
                    step(1 + k, slice(None), change)
                found, back_to = np.unique(np.concatenate(ids), return_inverse=True)
                change = np.zeros((len(found), self.vectors.shape[1]), np.float32)
                np.add.at(change, back_to, np.concatenate(moves))
                step(0, found[found > 0], change[found > 0])
        return self

    def tables_for(self, stream: np.ndarray) -> list[list[np.ndarray]]:
        """Filter parts for every place of one stream (cheaper than whole tables while learning)."""
        vectors = self.vectors[stream]
        return [[vectors @ k[j] for j in range(len(k))] for k in self.kernels]
