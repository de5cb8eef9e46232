"""Map-side token counting with a two-level pre-token cache.

The first level is a fixed-size broadcast hash table of token counts for frequent pre-tokens.
Misses fall back to the worker-local cache and then to the tokenizer. No shuffle is needed, and the
cache contents affect only performance, never the counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    slice_batches,
)
from covershift.llm.frames import sanitize_text
from covershift.llm.pretokens import PieceEncoder

MAX_KEY_BYTES = 15
SCOUTS = 6

_SLOT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8"), ("n_tokens", "u1")])
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def _cache_keys(
    pieces: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's slot and key (first 15 bytes plus length, exact for short pieces)."""
    data, offsets = flatten_bytes(pieces)
    windows = uint64_windows(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    head = windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    tail = windows[starts + 8] & _BYTE_PREFIX_MASKS[np.clip(lengths - 8, 0, 7)]
    tail |= np.minimum(lengths, MAX_KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
    return (
        (mix64(head * GOLDEN_GAMMA + tail) % np.uint64(n_slots)).view(np.int64),
        head,
        tail,
    )


def _token_counts(encoder: PieceEncoder, pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode(pieces)).to_numpy() // 4


def _most_frequent(counts: pa.Table, limit: int) -> pa.Table:
    totals = counts.group_by("piece", use_threads=False).aggregate([("n", "sum")])
    totals = totals.select(["piece", "n_sum"]).rename_columns(["piece", "n"])
    return totals.sort_by([("n", "descending")]).slice(0, limit)


def build_token_count_cache(
    texts: DataFrame, encoder: PieceEncoder, n_slots: int, sample_bytes: int
) -> np.ndarray:
    """Build the first-level cache, a hash table of ``n_slots`` 17-byte slots.

    ``SCOUTS`` tasks each sample ``sample_bytes`` of text and return their most frequent short
    pre-tokens. On a collision, the slot keeps the most frequent pre-token.
    """

    def sample_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, bytes_read = [], 0
        for batch in slice_batches(batches):
            pieces, _ = encoder.cut(batch["text"])
            batch_counts = pa.table(
                {"piece": pieces.dictionary, "n": np.bincount(pieces.indices)}
            )
            counts.append(
                batch_counts.filter(
                    pc.binary_length(pc.field("piece")) <= MAX_KEY_BYTES
                )
            )
            bytes_read += batch.nbytes
            if bytes_read >= sample_bytes:
                break
        if counts:
            yield from _most_frequent(
                pa.concat_tables(counts), n_slots // 4
            ).to_batches()

    counts_df = (
        texts.select("text")
        .coalesce(SCOUTS)
        .mapInArrow(sample_pieces, "piece binary, n bigint")
    )
    pieces = _most_frequent(counts_df.toArrow(), n_slots // 2)["piece"].combine_chunks()
    cache = np.zeros(n_slots, _SLOT_DTYPE)
    slots, head, tail = _cache_keys(pieces, n_slots)
    slots, first_idx = np.unique(slots, return_index=True)
    cache["head"][slots], cache["tail"][slots] = head[first_idx], tail[first_idx]
    cache["n_tokens"][slots] = _token_counts(encoder, pieces.take(first_idx))
    return cache


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_slots: int = 2**18,
    sample_bytes: int = 2**23,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer library.

    No special tokens are added, and any that appear literally in a text get the library's default
    handling. Null text is treated as empty. Null ids, duplicate ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.

    ``table_slots`` limits the size of the broadcast cache, and ``sample_bytes`` limits the text
    sampled to populate it. Every text is counted in full regardless of either setting.
    """
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        build_token_count_cache(texts, encoder, table_slots, sample_bytes)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pieces, offsets = encoder.cut(batch["text"])
            slots, head, tail = _cache_keys(pieces.dictionary, table_slots)
            entries = broadcast_cache.value[slots]
            lengths = entries["n_tokens"].astype(np.int64)
            is_miss = (entries["head"] != head) | (entries["tail"] != tail)
            lengths[is_miss] = _token_counts(encoder, pieces.dictionary.filter(is_miss))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(
                        lengths_to_offsets(lengths[pieces.indices.to_numpy()])[offsets]
                    ),
                }
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
