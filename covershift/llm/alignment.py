"""Vectorized alignment of batches of anchor chains, each bounded by an edit budget.

Based on Ukkonen, "Algorithms for approximate string matching" (1985): for each edit count, only
the furthest-reaching point on each diagonal is needed. Every gap and every chain end is one lane
(column) of a shared wavefront array, and is dropped once it completes or exhausts its budget.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from covershift.llm.batches import (
    changes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)

_MAX_CELLS = 2**20
_EPSILON = 1e-9


class EditBudget(NamedTuple):
    """Passage thresholds: at least ``min_words`` words and at most ``share`` edits per word.

    Edits tend to cluster, so a partial alignment may exceed that rate by ``overdraft`` edits.
    """

    min_words: int
    share: float
    overdraft: float


class Strand(NamedTuple):
    """Concatenated word codes, with each chain's bounds and whether its text is truncated there."""

    codes: np.ndarray
    bounds: np.ndarray
    is_cut: np.ndarray

    def of(self, chain_ids: np.ndarray) -> "Strand":
        """Select the bounds and truncation flags of the given chains, sharing the word codes."""
        return Strand(self.codes, self.bounds[:, chain_ids], self.is_cut[:, chain_ids])


class Chains(NamedTuple):
    """Anchors of ``size`` words starting at ``x`` and ``y``, grouped into chains by ``offsets``."""

    x: np.ndarray
    y: np.ndarray
    size: np.ndarray
    offsets: np.ndarray

    def of(self, chain_ids: np.ndarray) -> "Chains":
        """Select the chains at the given indices."""
        counts = np.diff(self.offsets)[chain_ids]
        anchors = concat_ranges(self.offsets[chain_ids], counts)
        return Chains(
            self.x[anchors],
            self.y[anchors],
            self.size[anchors],
            lengths_to_offsets(counts),
        )


class Wavefronts:
    """Furthest-reaching points for aligning ``own[x:x_end]`` to ``other[y:y_end]`` in each lane."""

    def __init__(self, own: np.ndarray, other: np.ndarray, *bounds: np.ndarray):
        x, x_end, y, y_end = bounds
        self.edits, self.lanes = 0, np.arange(len(x))
        self._own = own
        self._other = other
        self._bounds = np.array([x, x_end, y - x, y_end])
        self._slide(x[None])

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the active lanes selected by ``mask``."""
        if not mask.all():
            self.lanes, self._bounds, self._front = (
                np.compress(mask, values, axis=-1)
                for values in (self.lanes, self._bounds, self._front)
            )

    def advance(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance one edit and return the lane and both lengths of alignments ending in a match."""
        advanced = self._front + 1
        front = np.concatenate([advanced, advanced[-1:], self._front[-1:]])
        np.maximum(front[1:-1], advanced, out=front[1:-1])
        np.maximum(front[2:], self._front, out=front[2:])
        self.edits += 1
        rows, lanes = np.divmod(self._slide(front), max(len(self.lanes), 1))
        lengths = self._front[rows, lanes] - self._bounds[0, lanes]
        return self.lanes[lanes], lengths, lengths + rows - self.edits

    def furthest(self) -> np.ndarray:
        """Return the maximum number of ``own`` words consumed in each lane."""
        return self._front.max(axis=0) - self._bounds[0]

    def furthest_in_other(self, mask: np.ndarray) -> np.ndarray:
        """Return the maximum number of ``other`` words consumed in each selected lane."""
        return (self._front[:, mask] + self._diagonals()).max(axis=0) - self._bounds[
            0, mask
        ]

    def has_arrived(self) -> np.ndarray:
        """Return a mask of the lanes that have reached the ends of both sequences."""
        _, x_end, shift, y_end = self._bounds
        diagonal = y_end - x_end - shift
        rows = np.clip(diagonal + self.edits, 0, 2 * self.edits)
        return (abs(diagonal) <= self.edits) & (
            self._front[rows, np.arange(len(rows))] == x_end
        )

    def _diagonals(self) -> np.ndarray:
        return np.arange(-self.edits, self.edits + 1)[:, None]

    def _agree(
        self, x: np.ndarray, shifts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        words = self._own.take(x, mode="clip")
        return (words == self._other.take(x + shifts, mode="clip")) & (x < stops)

    def _slide(self, front: np.ndarray) -> np.ndarray:
        """Extend each point over matching words and return the flat indices of those that moved."""
        _, x_end, shift, y_end = self._bounds
        shifts = shift + self._diagonals()
        stops = np.minimum(x_end, y_end - shifts)
        x = np.minimum(front, stops).ravel()
        shifts = shifts.ravel()
        stops = stops.ravel()
        extended = active = np.flatnonzero(self._agree(x, shifts, stops))
        width = 1
        while len(active):
            width = min(4 * width, _MAX_CELLS // len(active) + 2)
            lookahead = x[active, None] + np.arange(width)
            matches = self._agree(lookahead, shifts[active, None], stops[active, None])
            all_match = matches.all(axis=1)
            x[active] += np.where(all_match, width, matches.argmin(axis=1))
            active = active[all_match]
        self._front = x.reshape(front.shape)
        return extended


def compute_gap_edit_distances(
    own: np.ndarray, other: np.ndarray, gaps: np.ndarray, budgets: np.ndarray
):
    """Compute the edit distance of each gap. The rows of ``gaps`` hold the four bounds.

    A gap that exceeds its budget is assigned the cost of a full replacement.
    """
    edits = np.maximum(gaps[1] - gaps[0], gaps[3] - gaps[2])
    min_edits = abs(gaps[1] - gaps[0] - gaps[3] + gaps[2])
    max_edits = np.minimum(budgets, edits - 1)
    fronts = Wavefronts(own, other, *gaps)
    fronts.keep(min_edits <= max_edits)
    while len(lanes := fronts.lanes):
        is_complete = fronts.has_arrived()
        edits[lanes[is_complete]] = fronts.edits
        fronts.keep(~is_complete & (fronts.edits + 1 <= max_edits[lanes]))
        fronts.advance()
    return edits


def _build_bidirectional_lanes(
    strand: Strand, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word codes followed by their reverse, and the left and right lane bounds."""
    total_length, (low, high) = 2 * len(strand.codes), strand.bounds
    mirrored_codes = np.concatenate([strand.codes, strand.codes[::-1]])
    return (
        mirrored_codes,
        np.append(total_length - start, end),
        np.append(total_length - low, high),
    )


def _find_extensions(
    own: Strand, other: Strand, cores: np.ndarray, budget: EditBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Find extensions for both ends of each core, and flag cores that hit a truncation boundary.

    An extension holds its lane, its length in each sequence and its edit count. To rule out chance
    word matches, it must end in a match and have at least one match for every two edits.
    """
    (words, *x), (other_words, *y) = _build_bidirectional_lanes(
        own, *cores[:2]
    ), _build_bidirectional_lanes(other, *cores[2:4])
    fronts = Wavefronts(words, other_words, *x, *y)
    max_length = x[1] - x[0]
    other_max_length = y[1] - y[0]
    slack = np.tile(
        budget.share * (cores[1] - cores[0]) - cores[4] + budget.overdraft, 2
    )
    exact_length = fronts.furthest()
    needs_context = np.zeros(len(max_length), bool)
    max_edits = 2 * (np.minimum(max_length, other_max_length) - exact_length)
    best_lengths = exact_length.copy()
    best_scores = budget.share * exact_length
    extensions = [
        np.array(
            [fronts.lanes, exact_length, exact_length, np.zeros_like(exact_length)]
        )
    ]
    is_truncated = own.is_cut.ravel()
    is_other_truncated = other.is_cut.ravel()
    while len(lanes := fronts.lanes):
        reach, half = fronts.furthest(), len(lanes) // 2
        score = budget.share * reach - fronts.edits
        best_scores[lanes] = np.maximum(best_scores[lanes], score)
        is_viable = slack[lanes] + score + np.roll(best_scores[lanes], half) >= 0
        is_viable &= (fronts.edits < max_edits[lanes]) & (
            best_lengths[lanes] < max_length[lanes]
        )
        # Keep both ends active while either is viable, since they share one edit budget.
        is_done = ~(is_viable | np.roll(is_viable, half))
        done = lanes[is_done]
        needs_context[done] = is_truncated[done] & (reach[is_done] >= max_length[done])
        needs_context[done] |= is_other_truncated[done] & (
            fronts.furthest_in_other(is_done) >= other_max_length[done]
        )
        fronts.keep(~is_done)
        lane, length, other_length = fronts.advance()
        is_valid = (
            2 * (np.maximum(length, other_length) - exact_length[lane])
            >= 3 * fronts.edits
        )
        is_valid &= length > best_lengths[lane]
        np.maximum.at(best_lengths, lane[is_valid], length[is_valid])
        candidates = np.array(
            [lane, length, other_length, np.full_like(lane, fronts.edits)]
        )
        extensions.append(candidates[:, is_valid & (length == best_lengths[lane])])
    extensions = np.hstack(extensions)
    return extensions[
        :, np.argsort(extensions[0], kind="stable")
    ], needs_context.reshape(2, -1).any(axis=0)


def _select_best_passages(passages: np.ndarray) -> np.ndarray:
    """Select the highest-scoring passage (matches minus edits) for each core."""
    start, end, _, _, edits, core_ids = passages
    order = np.lexsort([edits, 2 * edits - (end - start), core_ids])
    return passages[:, order[changes(core_ids[order])]]


def _build_passages(
    cores: np.ndarray, extensions: np.ndarray, budget: EditBudget
) -> np.ndarray:
    """Pair left and right extensions and return each core's best passage, if any, and its index."""
    # Prune an extension if a longer one in the same lane leaves at least as much budget.
    ranks = np.unique(
        budget.share * extensions[1] - extensions[3], return_inverse=True
    )[1]
    slack_keys = ranks - extensions[0] * len(ranks)
    extensions = extensions[:, changes(np.maximum.accumulate(slack_keys[::-1]))[::-1]]
    n_cores = cores.shape[1]
    offsets = np.searchsorted(extensions[0], np.arange(n_cores, 2 * n_cores + 1))
    left_lanes = extensions[0, : offsets[0]]
    results = []
    right_counts = np.diff(offsets)[left_lanes]
    for start, count in chunk_by_size(right_counts, _MAX_CELLS // 4):
        chunk = np.arange(start, start + count)
        core_ids, *left = extensions[:, np.repeat(chunk, right_counts[chunk])]
        _, *right = extensions[
            :, concat_ranges(offsets[left_lanes[chunk]], right_counts[chunk])
        ]
        extended = cores[:, core_ids] + [
            -left[0],
            right[0],
            -left[1],
            right[1],
            left[2] + right[2],
        ]
        length = extended[1] - extended[0]
        is_valid = (length >= budget.min_words) & (
            extended[4] <= budget.share * length + _EPSILON
        )
        results.append(
            _select_best_passages(np.vstack([extended, core_ids])[:, is_valid])
        )
    return _select_best_passages(np.hstack(results))


def _find_split_anchors(
    gap_edits: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the anchor after each segment's highest-cost gap, breaking ties toward the middle."""
    inner = concat_ranges(low + 1, high - low - 1)
    segment_ids = np.repeat(np.arange(len(low)), high - low - 1)
    order = np.lexsort(
        [abs(2 * inner - (low + high)[segment_ids]), -gap_edits[inner], segment_ids]
    )
    return inner[order[changes(segment_ids[order])]]


def align(
    own: Strand, other: Strand, chains: Chains, budget: EditBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Align ``chains`` and return the passages and a mask of chains that need more context.

    Each passage is a column holding its four bounds, edit count and chain index. Chains that need
    more context produce no passages. Gaps between anchors are aligned within the whole chain's
    budget, and both ends are extended until the budget is exhausted. A segment that produces no
    passage is split at its highest-cost gap.
    """
    x, y, size, offsets = chains
    x_end = x + size
    y_end = y + size
    low = offsets[:-1]
    high = offsets[1:]
    mismatches = (
        own.codes[concat_ranges(x, size)] != other.codes[concat_ranges(y, size)]
    )
    cum_anchor_edits = lengths_to_offsets(mismatches)[lengths_to_offsets(size)]
    inner = concat_ranges(low + 1, high - low - 1)
    gap_edits = np.zeros(len(x), np.int64)
    budgets = np.repeat(budget.share * (x_end[high - 1] - x[low]), high - low - 1)
    bounds = np.array([x_end[inner - 1], x[inner], y_end[inner - 1], y[inner]])
    gap_edits[inner] = compute_gap_edit_distances(
        own.codes, other.codes, bounds, budgets + budget.overdraft
    )
    cum_gap_edits = lengths_to_offsets(gap_edits)
    chain_ids = np.arange(len(low))
    results = [np.empty((6, 0), np.int64)]
    needs_context = np.zeros(len(low), bool)
    while len(chain_ids):
        edits = (
            cum_anchor_edits[high]
            - cum_anchor_edits[low]
            + cum_gap_edits[high]
            - cum_gap_edits[low + 1]
        )
        cores = np.array([x[low], x_end[high - 1], y[low], y_end[high - 1], edits])
        extensions, hit_boundary = _find_extensions(
            own.of(chain_ids), other.of(chain_ids), cores, budget
        )
        *passages, core_ids = _build_passages(cores, extensions, budget)
        results.append(np.array([*passages, chain_ids[core_ids]]))
        needs_context[chain_ids[hit_boundary]] = True
        should_split = (high - low > 1) & ~needs_context[chain_ids]
        should_split[core_ids] = False
        low = low[should_split]
        high = high[should_split]
        chain_ids = np.tile(chain_ids[should_split], 2)
        split_anchors = _find_split_anchors(gap_edits, low, high)
        low = np.append(low, split_anchors)
        high = np.append(split_anchors, high)
    results = np.hstack(results)
    return results[:, ~needs_context[results[-1]]], needs_context


def align_uncovered(
    own: Strand, other: Strand, chains: Chains, ranks: np.ndarray, budget: EditBudget
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run ``align`` in batches, skipping chains covered by a passage from an earlier batch.

    Chains are selected by their ``ranks`` within a text pair, halving the stride with each batch.
    This avoids realigning repetitive texts from every seed. Each batch yields its passages and the
    indices of the chains that need more context.
    """
    starts = chains.x[chains.offsets[:-1]]
    ends = (chains.x + chains.size)[chains.offsets[1:] - 1]
    pending = np.arange(len(ranks))
    covered_ends = np.zeros(len(own.codes), np.int64)
    for stride_bits in range(int(ranks.max()).bit_length(), -1, -1):
        in_batch = ranks[pending] % 2**stride_bits == 0
        batch = pending[in_batch]
        pending = pending[~in_batch]
        passages, needs_context = align(
            own.of(batch), other.of(batch), chains.of(batch), budget
        )
        passages[-1] = batch[passages[-1]]
        yield passages, batch[needs_context]
        if len(pending):
            np.maximum.at(covered_ends, passages[0], passages[1])
            pending = pending[
                np.maximum.accumulate(covered_ends)[starts[pending]] < ends[pending]
            ]
