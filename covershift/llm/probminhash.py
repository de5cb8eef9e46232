"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions" (2018), and Ertl, "ProbMinHash" (2020). When no shingle repeats within a text, the
similarity equals the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from covershift.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_words,
    window_hashes,
)


class Shingles(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, sorted within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at ``row``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` words. A shorter or empty text yields a single shingle."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes
    n_shingles = np.diff(starts) - width + 1
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = changes(hashes)
    is_first[offsets[:-1]] = True
    first, weights = runs(is_first)
    return Shingles(hashes[first], weights, np.searchsorted(first, offsets))


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_registers`` registers for each text.

    Two texts match in a given register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight and whose arrivals are assigned to
    random registers. A register stores the shingle that arrives first. A process stops once its
    time reaches that of every register of its text, which for a long text takes one arrival.
    """
    n_rows = len(shingles.offsets) - 1
    min_times = np.full(n_rows * n_registers, np.inf)
    signatures = np.zeros(n_rows * n_registers, np.uint64)
    rows = np.repeat(np.arange(n_rows), np.diff(shingles.offsets))
    hashes, rates, last_times = shingles.hashes, shingles.weights, np.zeros(len(rows))
    n_draws = 0
    while len(rows):
        steps = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)[:, None]
        bits = mix64(hashes + steps * GOLDEN_GAMMA).view(np.int64)
        interarrival_times = -np.log(((bits & 2**40 - 1) + 0.5) / 2**40)
        times = last_times + np.cumsum(interarrival_times, axis=0) / rates
        register_indices = rows * n_registers + (
            (bits >> 40 & 2**24 - 1) * n_registers >> 24
        )
        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        is_min = min_times[register_indices] == times
        signatures[register_indices[is_min]] = np.broadcast_to(hashes, is_min.shape)[
            is_min
        ]
        is_active = times[-1] < min_times.reshape(n_rows, n_registers).max(axis=1)[rows]
        rows, hashes, rates, last_times = (
            values[is_active] for values in (rows, hashes, rates, times[-1])
        )
        n_draws += len(steps)
    return signatures.reshape(n_rows, n_registers)


def probability_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two (hashes, weights) pairs.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    """
    (hashes, weights), (other_hashes, other_weights) = first, second
    positions = np.searchsorted(other_hashes, hashes) % len(other_hashes)
    is_shared = other_hashes[positions] == hashes
    x = weights[is_shared]
    y = other_weights[positions[is_shared]]
    # When sorted by x / y, the maximum is the y term up to i and the x term after it.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_terms = weights.sum() - np.cumsum(x)
    y_terms = other_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_terms / x + y_terms / y)))


class ShingleComparator:
    """Computes pairwise similarities among ``count`` texts of ``shingles`` from index ``first``."""

    def __init__(self, shingles: Shingles, first: int, count: int):
        offsets = shingles.offsets[first : first + count + 1]
        shingle_slice = slice(offsets[0], offsets[-1])
        self._texts = Shingles(
            shingles.hashes[shingle_slice],
            shingles.weights[shingle_slice],
            offsets - offsets[0],
        )
        self._distinct, self._codes = np.unique(self._texts.hashes, return_inverse=True)
        self._totals = self._per_text(self._texts.weights)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._texts.offsets[:-1])

    def bounds(self, row: int) -> np.ndarray:
        """Return upper bounds on the similarity between the text at ``row`` and every text.

        Each bound treats the pair's shared shingles as a single shingle.
        """
        hashes, weights = self._texts.of(row)
        row_weights = np.zeros(len(self._distinct), weights.dtype)
        row_weights[np.searchsorted(self._distinct, hashes)] = weights
        row_weights = row_weights[self._codes]
        shared_weight = self._per_text(row_weights)
        other_shared_weight = self._per_text(self._texts.weights * (row_weights > 0))
        with np.errstate(divide="ignore"):
            return 1 / (
                self._totals[row] / shared_weight
                + self._totals / other_shared_weight
                - 1
            )

    def similarity(self, row: int, other_row: int) -> float:
        """Return the exact similarity of the texts at ``row`` and ``other_row``."""
        return probability_jaccard(self._texts.of(row), self._texts.of(other_row))
