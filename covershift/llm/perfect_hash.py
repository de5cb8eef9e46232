"""Minimal perfect hashing: map n distinct keys to slots 0..n-1 without storing the keys.

Implements the cascading bit arrays of Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets" (2017). Each key sets a bit at the first level where it collides with no other
remaining key. Its slot is that bit's rank, the number of set bits before it. This takes about 3.3
bits and 1.6 probes per key. Keys are rows of two unsigned 64-bit integers.
"""

import numpy as np

from covershift.llm.batches import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_FINGERPRINT_SEED = 2**32
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])


def _hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(mix64(keys[:, 0]) + np.uint64(seed)) + keys[:, 1])


def _compute_bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (_hash_keys(keys, level) % np.uint64(n_bits)).view(np.int64)


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return 64-bit fingerprints, used to reject unknown keys that map to another key's slot."""
    return _hash_keys(keys, _FINGERPRINT_SEED)


def build_perfect_hash(keys: np.ndarray) -> bytes:
    """Build a perfect hash for distinct ``keys``, serialized as level count, sizes and bits."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("The keys of a perfect hash function must be distinct")
    levels = []
    while len(keys):
        n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
        positions = _compute_bit_positions(keys, len(levels), n_bits)
        levels.append(np.bincount(positions, minlength=n_bits) == 1)
        keys = keys[~levels[-1][positions]]
    header = np.array([len(levels), *map(len, levels)], "<i8").tobytes()
    return header + b"".join(
        np.packbits(level, bitorder="little").tobytes() for level in levels
    )


class PerfectHash:
    """A minimal perfect hash function loaded from the output of ``build_perfect_hash``."""

    def __init__(self, serialized: bytes):
        n_levels = int.from_bytes(serialized[:8], "little")
        self._sizes = np.frombuffer(serialized, "<i8", n_levels, 8)
        self._bytes = np.frombuffer(serialized, np.uint8, offset=8 + 8 * n_levels)
        self._set_before = lengths_to_offsets(_POPCOUNT_TABLE[self._bytes])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bit_offset, n_bits) in enumerate(
            zip(lengths_to_offsets(self._sizes), self._sizes)
        ):
            byte_index, bit_index = np.divmod(
                bit_offset + _compute_bit_positions(keys[pending], level, n_bits), 8
            )
            byte = self._bytes[byte_index]
            is_set = (byte >> bit_index) & 1 == 1
            rank = (
                self._set_before[byte_index]
                + _POPCOUNT_TABLE[byte & ((1 << bit_index) - 1)]
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots
