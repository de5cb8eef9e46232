"""Text features for quality ranking: surface statistics and hashed n-grams."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from covershift.llm.batches import (
    Words,
    changes,
    flatten_bytes,
    runs,
    split_words,
    chunk_texts,
    window_hashes,
)

# Byte classes whose relative frequencies are features. All other ASCII bytes form one more class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"-()",
    b"!?",
)
_N_KINDS = len(_BYTE_KINDS) + 1
_BYTE_KIND_TABLE = np.array(
    [
        sum(i for i, kind in enumerate(_BYTE_KINDS, 1) if byte in kind)
        for byte in range(256)
    ]
)
_BUCKET_BITS = 10
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

N_SURFACE_FEATURES = _N_KINDS + 7
N_NGRAM_FEATURES = 2 * 2**_BUCKET_BITS
NGRAM_SCALE = 255


class Features(NamedTuple):
    """Feature matrices with one row per text.

    ``surface`` holds byte class frequencies, log word count, log mean word length, and the
    fractions of short words, consecutive duplicate words, repeated words, repeats of the most
    frequent word and repeated trigrams. ``grams`` holds hash buckets of lowercase byte trigrams,
    followed by hash buckets of word unigrams and bigrams. Each bucket stores the square root of its
    relative frequency, scaled by ``NGRAM_SCALE``.
    """

    surface: np.ndarray
    grams: np.ndarray


def _count_repeats(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of an earlier hash per row, in total and for the most frequent hash."""
    sorted_keys = np.sort(
        rows.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
    )
    starts, counts = runs(changes(sorted_keys))
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, rows[starts], counts - 1)
    return np.bincount(rows[starts], counts - 1, n_rows), max_repeats


def _extract_surface_features(texts: pa.Array, words: Words) -> np.ndarray:
    n_rows = len(texts)
    data, offsets = flatten_bytes(texts)
    flat_idx = (
        np.repeat(np.arange(n_rows) * _N_KINDS, np.diff(offsets))
        + _BYTE_KIND_TABLE[data]
    )
    kind_counts = np.bincount(flat_idx, minlength=n_rows * _N_KINDS).reshape(
        n_rows, _N_KINDS
    )
    n_words = np.maximum(np.diff(words.offsets), 1)
    is_trigram = words.rows[2:] == words.rows[:-2]
    trigrams = window_hashes(words.hashes, 3)[is_trigram], words.rows[2:][is_trigram]
    word_counts = [
        np.bincount(words.rows, words.lengths <= 3, n_rows),
        np.bincount(words.rows, ~changes(words.rows, words.hashes), n_rows),
        *_count_repeats(words.hashes, words.rows, n_rows),
        _count_repeats(*trigrams, n_rows)[0],
    ]
    return np.column_stack(
        [
            kind_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.log(n_words),
            np.log1p(np.bincount(words.rows, words.lengths, n_rows) / n_words),
            *(count / n_words for count in word_counts),
        ]
    )


def _quantize_sqrt_frequencies(
    rows: np.ndarray, buckets: np.ndarray, n_rows: int
) -> np.ndarray:
    counts = np.bincount(
        rows << _BUCKET_BITS | buckets, minlength=n_rows << _BUCKET_BITS
    )
    counts = counts.reshape(n_rows, -1).astype(np.float32)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.rint(np.sqrt(frequencies) * NGRAM_SCALE).astype(np.uint8)


def _extract_ngram_features(texts: pa.Array, words: Words) -> np.ndarray:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = data.astype(np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    trigram_buckets = (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
    is_trigram = rows[:-2] == rows[2:]
    is_bigram = words.rows[:-1] == words.rows[1:]
    hashes = np.append(words.hashes, window_hashes(words.hashes, 2)[is_bigram])
    word_buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    return np.hstack(
        [
            _quantize_sqrt_frequencies(
                rows[2:][is_trigram], trigram_buckets[is_trigram], len(texts)
            ),
            _quantize_sqrt_frequencies(
                np.append(words.rows, words.rows[1:][is_bigram]),
                word_buckets,
                len(texts),
            ),
        ]
    )


def extract_text_features(texts: pa.Array) -> Iterator[Features]:
    """Yield features for complete, non-null texts in chunks with a bounded number of rows."""
    for bounds in chunk_texts(texts, per_row=N_NGRAM_FEATURES):
        chunk = texts.slice(*bounds)
        words = split_words(chunk)
        yield Features(
            _extract_surface_features(chunk, words).astype(np.float32),
            _extract_ngram_features(chunk, words),
        )
