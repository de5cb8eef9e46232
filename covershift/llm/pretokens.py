"""Tokenize text in cacheable pieces to avoid re-encoding repeated pieces.

A BPE tokenizer first splits text into pre-tokens and never merges across them. This module splits
only at guaranteed pre-token boundaries. Each piece is therefore one pre-token, or occasionally a
few, and the tokenizer library encodes it to the same ids it would have in the full text.
"""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from covershift.llm.batches import to_binary_array, flatten_bytes

CACHE_ENTRIES = 2**19
MAX_CACHED_BYTES = 64

# Split pattern for end-of-word vocabularies. It splits at every guaranteed byte-level boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Non-ASCII code points currently or formerly classified as whitespace.
_WIDE_SPACES = (
    *(0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _WIDE_SPACES
]

_UNSURE, _SPACE, _LETTER, _DIGIT, _MARK = range(5)
_BYTE_KIND_TABLE = np.full(256, _UNSURE, np.uint8)
_BYTE_KIND_TABLE[list(string.whitespace.encode())] = _SPACE
_BYTE_KIND_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KIND_TABLE[list(string.digits.encode())] = _DIGIT
_BYTE_KIND_TABLE[list(string.punctuation.replace("'", "").encode())] = _MARK


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _supports_safe_splitting(config: dict) -> bool:
    """Return whether the split boundaries are proven safe for a ``tokenizers`` configuration."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = True
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            is_supported = pattern == {"Regex": _WORD_PATTERN}
        case _:
            is_supported = False
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        is_supported
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _load_tokenizer(
    model: bytes, is_json: bool
) -> tuple[Callable[[str], list[int]], int]:
    """Return an encode function and the maximum token id.

    The function does not add special tokens, truncate or pad.
    """
    if not is_json:
        processor = SentencePieceProcessor(model_proto=model)
        return processor.encode, processor.vocab_size() - 1
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_token_id = max(tokenizer.get_vocab().values())
    return (
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        max_token_id,
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token starts, with one entry per byte and one for the end."""
    kinds = _BYTE_KIND_TABLE[data]
    prev_kind, next_kind = kinds[:-1], kinds[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (prev_kind > _SPACE) & (next_kind != prev_kind) & (next_kind != _UNSURE)
    )
    # Whitespace after an unclassified character starts a pre-token, unless both are whitespace.
    ambiguous = np.flatnonzero((prev_kind == _UNSURE) & (next_kind == _SPACE))
    trailing_bytes = data[ambiguous - 1].astype(np.uint16) << 8 | data[ambiguous]
    is_boundary[ambiguous + 1] = ~np.isin(trailing_bytes, _WIDE_SPACE_ENDINGS)
    # A single line break or tab is its own pre-token, whereas a space attaches to the next word.
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (prev_kind == _SPACE)
        & (data[:-1] != ord(" "))
        & (next_kind > _SPACE)
    )
    return is_boundary


class PieceEncoder:
    """Wraps a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file for use in Spark tasks.

    The file is read on the driver and broadcast. Each Python worker loads it once and caches up to
    ``CACHE_ENTRIES`` pieces across tasks. If the tokenizer's splitting rules are not recognized,
    each text is encoded as a single piece.
    """

    def __init__(self, spark: SparkSession, path: str):
        model = Path(path).read_bytes()
        self._is_json = str(path).endswith(".json")
        config = json.loads(model) if self._is_json else {}
        self._cuts = _supports_safe_splitting(config)
        self._specials = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._worker: Broadcast = spark.sparkContext.broadcast(
            {"model": model, "cache": {}}
        )
        self.highest_id = _load_tokenizer(model, self._is_json)[1]

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split ``texts``, returning the pieces in order and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data) if self._cuts else np.zeros(len(data) + 1, bool)
        )
        for special_token in self._specials:
            for token_match in re.finditer(re.escape(special_token), data.data):
                is_boundary[token_match.start() + 1 : token_match.end()] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, packed as little-endian unsigned 32-bit integers."""
        worker_state = self._worker.value
        if "encode" not in worker_state:
            worker_state["encode"] = _load_tokenizer(
                worker_state["model"], self._is_json
            )[0]
        encode = worker_state["encode"]
        cache = worker_state["cache"]

        def encode_and_cache(piece: bytes) -> bytes:
            ids = np.array(encode(piece.decode()), "<u4").tobytes()
            if len(piece) <= MAX_CACHED_BYTES:
                if len(cache) >= CACHE_ENTRIES:
                    cache.clear()
                cache[piece] = ids
            return ids

        ids = [
            cache.get(piece) or encode_and_cache(piece)
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.large_binary())

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        pieces, offsets = self.cut(texts)
        data, piece_offsets = flatten_bytes(
            self.encode(pieces.dictionary).take(pieces.indices)
        )
        return data.view("<u4"), piece_offsets[offsets] // 4
