"""Array helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several pieces laid end to end starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` steps, for every ``i`` in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin wherever ``is_first`` holds."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """The start and length of runs of rows whose sizes pass ``limit`` by one row at most."""
    starts, lengths = runs(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return zip(starts.tolist(), lengths.tolist())


def chunk_texts(texts: pa.Array, per_row: int = 64) -> Iterator[tuple[int, int]]:
    """Portions of about ``SLICE_BYTES``, in which a row counts as its bytes plus ``per_row``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + per_row, SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", per_row: int = 64
) -> Iterator[pa.RecordBatch]:
    """The rows in slices small enough that arrays with an entry per byte stay small too."""
    for batch in batches:
        for start, length in chunk_texts(batch[column], per_row):
            yield batch.slice(start, length)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut non-empty batches that are sorted by ``keys`` so that no group lies in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(changes(*(batch[key].to_numpy() for key in keys)))[
            -1
        ]
        if (
            last_start
            or held
            and any(held[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that one or more half-open spans cover."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries laid end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values`` between each two ``offsets``, as a binary column."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ``values`` between each two ``offsets``, as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[step : step + count]
    return mix64(hashes)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the first with the lowest top half.

    The choice depends on nothing outside the window, so equal windows choose alike.
    """
    low_half = np.uint64(2**32 - 1)
    lowest = (hashes & ~low_half) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return (lowest & low_half).view(np.int64)


class Words(NamedTuple):
    """The lower-cased words of some texts, laid end to end. ASCII white space separates words."""

    hashes: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The hash, the code points and the row of each word of non-null texts."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    codes = coded.indices.to_numpy()
    lengths = pc.utf8_length(coded.dictionary).to_numpy()[codes]
    is_word = lengths > 0
    rows = pc.list_parent_indices(split).to_numpy()[is_word]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return Words(hashes[codes[is_word]], lengths[is_word], rows, offsets)
