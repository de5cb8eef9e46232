"""Collinear chaining of seed matches between two word sequences, with a gap penalty."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Anchor(NamedTuple):
    """A match of ``size`` words starting at ``x`` in one sequence and ``y`` in the other."""

    x: int
    y: int
    size: int


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, identity: tuple):
        self._nodes = [identity] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def compute_chain_scores(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each anchor, and its predecessor's index or -1.

    An anchor may start up to ``overlap`` words before its predecessor ends. A chain's score is the
    sum of its anchor sizes, minus ``gap_cost`` for each word, in either sequence, between an
    anchor's earliest allowed start and its actual start. The penalty separates into one term per
    anchor, so a sweep along x with a Fenwick tree over y finds all best predecessors in O(n log n).
    """
    ends = [
        (x + size - overlap, y + size - overlap, i)
        for i, (x, y, size) in enumerate(anchors)
    ]
    ends.sort(reverse=True)
    y_ends = sorted(y for _, y, _ in ends)
    tree = _PrefixMaxTree(len(y_ends), (-np.inf, -1))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    for index in sorted(range(len(anchors)), key=anchors.__getitem__):
        x, y, size = anchors[index]
        while ends[-1][0] <= x:
            x_end, y_end, candidate = ends.pop()
            adjusted_score = scores[candidate] + gap_cost * (x_end + y_end)
            tree.offer(bisect_right(y_ends, y_end), (adjusted_score, candidate))
        adjusted_score, best = tree.up_to(bisect_right(y_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores[index], predecessors[index] = (
            (size + gain, best) if gain > 0 else (size, -1)
        )
    return scores, predecessors


def build_chains(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int
) -> Iterator[list[Anchor]]:
    """Partition the anchors into chains and yield them best first, with overlaps trimmed."""
    scores, predecessors = compute_chain_scores(anchors, gap_cost, overlap)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        reversed_chain = []
        while index in unused:
            unused.remove(index)
            reversed_chain.append(anchors[index])
            index = predecessors[index]
        chain = reversed_chain[-1:]
        for x, y, size in reversed(reversed_chain[:-1]):
            last = chain[-1]
            trim = max(0, last.x + last.size - x, last.y + last.size - y)
            chain.append(Anchor(x + trim, y + trim, size - trim))
        if chain:
            yield chain
