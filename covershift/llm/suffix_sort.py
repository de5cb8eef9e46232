"""Depth-limited suffix sorting using most-significant-digit (MSD) radix sort."""

import numpy as np

from covershift.llm.batches import changes, uint64_windows

DIGIT_BYTES = 8


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes at ``starts`` that share their first ``depth`` bytes with another one.

    Returns their indices into ``starts``, sorted by that prefix, and a mask marking the first
    suffix of each group of equal prefixes. Every suffix must be at least ``depth`` bytes long.

    Each pass reads the next eight bytes of the suffixes that are still tied, sorts the groups in
    which those bytes differ, and drops the suffixes that are now unique.
    """
    digits = uint64_windows(data)
    width = min(DIGIT_BYTES, depth)
    tied_idx = np.arange(len(starts))
    positions = starts.copy()
    is_first = tied_idx == 0
    for offset in [*range(0, depth - width, width), depth - width]:
        digit = digits[offset:][positions] << np.uint64(8 * (DIGIT_BYTES - width))
        is_mismatch = changes(digit) & ~is_first
        if is_mismatch.any():
            group_ids = np.cumsum(is_first)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[is_mismatch], kind="table")
            )
            order = to_sort[np.argsort(digit[to_sort].byteswap())]
            order = order[np.argsort(group_ids[order], kind="stable")]
            tied_idx[to_sort], positions[to_sort] = tied_idx[order], positions[order]
            is_first[to_sort] |= changes(digit[order])
        is_unique = is_first & np.append(is_first[1:], True)
        if is_unique.any():
            tied_idx = tied_idx[~is_unique]
            positions = positions[~is_unique]
            is_first = is_first[~is_unique]
    return tied_idx, is_first
