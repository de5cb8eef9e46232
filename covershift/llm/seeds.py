"""Match each word n-gram (seed) to its first occurrence in the corpus.

Documents are sorted into shards of about half a million words, so a single integer address encodes
both a word's location and its corpus order. Every word starts a seed, so seeds are packed into
binary blocks (about ten bytes per seed) and shuffled to hash buckets. Matches are then shuffled
back to their shard. To avoid skew from frequent seeds, each shard emits a distinct seed only once
and routes its local duplicates to a private bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import (
    to_binary_array,
    changes,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    runs,
    slice_batches,
    split_words,
    window_hashes,
)
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    Stage,
    get_shuffle_partitions,
    staging,
)
from covershift.llm.parcels import PARCEL_SCHEMA, Fields, BucketRouter, stable_argsort

# Words are encoded as 16-bit hashes, so one edit in 65,536 collides and looks like a match.
WORD_CODE_DTYPE = np.dtype("<u2")
SEEDS_PER_BUCKET = 2**21
ANCHOR_COLUMNS = ("source", "x", "y", "size")

_MIN_BUCKET_BITS = 8
# Hash bits that distinguish seeds within a bucket. About one seed in half a million gets a false
# match, which alignment later rejects.
_SEED_BITS = 40
_TAG_BITS = 24

# Takes a batch of rows from one shard and yields ascending word positions, along with the hashes
# of the seeds at those positions.
SeedGenerator = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class ShardLayout:
    """Bit layout of an address: shard, row and word position. Shard and row form a ``node``."""

    n_words: int
    shelf_bits: int
    row_bits: int
    place_bits: int

    @property
    def address_bits(self) -> int:
        """Total number of bits in an address."""
        return self.shelf_bits + self.row_bits + self.place_bits

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by shard and sort each partition by ``node``."""
        shard = F.shiftright("node", self.row_bits)
        return df.repartition(get_shuffle_partitions(df), shard).sortWithinPartitions(
            "node"
        )


def flatten_word_codes(
    batch: pa.RecordBatch, column: str = "words"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word codes of all rows, and the row offsets."""
    data, offsets = flatten_bytes(batch[column])
    return data.view(WORD_CODE_DTYPE), offsets // WORD_CODE_DTYPE.itemsize


def hash_seeds(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words."""
    return window_hashes(mix64(np.arange(2**16, dtype=np.uint64))[codes], width)


def shard_texts(texts: DataFrame, stage: Stage) -> tuple[DataFrame, ShardLayout]:
    """Sort ``texts`` into shards, encode ``text`` as ``words`` and assign each row a ``node``."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            codes = to_binary_array(words.hashes.astype(WORD_CODE_DTYPE), words.offsets)
            yield batch.select([*DOC_KEY_COLUMNS, "doc_id"]).append_column(
                "words", codes
            )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, batch in enumerate(slice_batches(batches, "words")):
            location = TaskContext.get().partitionId(), shard, np.arange(len(batch))
            for name, values in zip(("part", "shelf", "row"), location):
                batch = batch.append_column(name, pa.array(np.full(len(batch), values)))
            yield batch

    schema = "doc_key bigint, text_key bigint, doc_id bigint, words binary"
    with staging(texts.sparkSession) as temp_stage:
        # The serial number lets duplicate rows spread across range partitions.
        encoded_df = texts.mapInArrow(encode_words, schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        sorted_df = temp_stage(encoded_df).repartitionByRange(
            get_shuffle_partitions(texts), *DOC_KEY_COLUMNS, "serial"
        )
        sorted_df = sorted_df.sortWithinPartitions(*DOC_KEY_COLUMNS, "serial").drop(
            "serial"
        )
        docs = stage(
            sorted_df.mapInArrow(
                assign_shards, f"{schema}, part long, shelf long, row long"
            )
        )
    word_count = F.shiftright(F.octet_length("words"), 1)
    stats = docs.agg(
        F.sum(word_count), F.max(word_count), *map(F.max, ("part", "shelf", "row"))
    ).first()
    n_words, max_words, max_partition, max_shard, max_row = (
        stat or 0 for stat in stats
    )
    max_values = (max_partition + 1) * (max_shard + 1) - 1, max_row, max_words
    layout = ShardLayout(n_words, *(value.bit_length() for value in max_values))
    if layout.address_bits > 63:
        raise ValueError(
            f"In so large a corpus, a text of {max_words} words must be split"
        )
    shard = F.col("part") * (max_shard + 1) + F.col("shelf")
    node = F.shiftleft(shard, layout.row_bits) + F.col("row")
    return docs.select(*DOC_KEY_COLUMNS, "doc_id", node.alias("node"), "words"), layout


def _match_first_occurrences(chunks: Iterable[Fields]) -> Iterator[Fields]:
    """Yield (address, first address, seed) for repeated seeds, given one bucket in corpus order."""
    first_seen = np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in chunks:
        seeds, addresses = map(np.concatenate, zip(first_seen, chunk))
        order = stable_argsort(seeds)
        seeds, addresses = seeds[order], addresses[order]
        starts, counts = runs(changes(seeds))
        first_seen = (seeds[starts], addresses[starts])
        is_repeated = np.repeat(counts > 1, counts)
        if is_repeated.any():
            yield addresses[is_repeated], np.repeat(first_seen[1], counts)[
                is_repeated
            ], seeds[is_repeated]


def _resolve_first_occurrences(
    addrs: np.ndarray, first_addrs: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Resolve shard-local first occurrences to the first occurrence in the whole corpus."""
    repeat_idx = np.flatnonzero(addrs != first_addrs)
    local_idx = np.flatnonzero(first_addrs >= addrs.min())
    if len(repeat_idx):
        keys = (addrs[repeat_idx] - addrs.min()) << _TAG_BITS | tags[repeat_idx]
        lookup_keys = (first_addrs[local_idx] - addrs.min()) << _TAG_BITS | tags[
            local_idx
        ]
        order = stable_argsort(keys)
        match_idx = order.take(np.searchsorted(keys[order], lookup_keys), mode="clip")
        first_addrs = first_addrs.copy()
        first_addrs[local_idx] = np.where(
            keys[match_idx] == lookup_keys,
            first_addrs[repeat_idx[match_idx]],
            first_addrs[local_idx],
        )
    return first_addrs


def _build_anchor_batch(
    addrs: np.ndarray, first_addrs: np.ndarray, width: int, position_bits: int
) -> pa.RecordBatch:
    """Merge overlapping or adjacent matches on the same diagonal and group them by document."""
    order = stable_argsort(addrs)
    order = order[stable_argsort((addrs - first_addrs)[order])]
    addrs, first_addrs = addrs[order], first_addrs[order]
    starts, counts = runs(
        changes(addrs - first_addrs) | (np.diff(addrs, prepend=0) > width)
    )
    anchor_order = stable_argsort(addrs[starts])
    starts, ends = starts[anchor_order], (starts + counts - 1)[anchor_order]
    (node, x), (source, y) = (
        np.divmod(side[starts], 2**position_bits) for side in (addrs, first_addrs)
    )
    node_starts, counts = runs(changes(node))
    fields = source, x, y, addrs[ends] - addrs[starts] + width
    columns = [to_list_array(field, lengths_to_offsets(counts)) for field in fields]
    return pa.record_batch(
        [pa.array(node[node_starts]), *columns], ["node", *ANCHOR_COLUMNS]
    )


def find_anchors(
    docs: DataFrame,
    layout: ShardLayout,
    seed_generator: SeedGenerator,
    width: int,
    stage: Stage,
    n_shares: int = 1,
    several_at_a_place: bool = False,
) -> DataFrame:
    """Return the anchors (runs of matching ``width``-word seeds) of each ``node`` that has any.

    In ``ANCHOR_COLUMNS``, the ``size`` words starting at ``x`` first occurred at position ``y`` of
    ``source``, which is the node itself if it holds the first occurrence. Seeds are matched in
    ``n_shares`` sequential passes to limit disk usage.
    """
    n_buckets = layout.n_words // SEEDS_PER_BUCKET
    bucket_bits = max(n_buckets.bit_length(), _MIN_BUCKET_BITS)
    seed_bits = min(bucket_bits + _SEED_BITS, 63)
    address_bits = layout.address_bits
    n_tasks = max(n_buckets, get_shuffle_partitions(docs))
    position_bits = layout.place_bits
    seed_router = BucketRouter(
        [seed_bits, address_bits], bucket_bits, layout.row_bits + position_bits, n_tasks
    )
    tag_bits = _TAG_BITS if several_at_a_place else 0
    match_router = BucketRouter(
        [address_bits, address_bits, tag_bits], layout.shelf_bits, 0, n_tasks
    )

    def generate_seeds(
        batches: Iterator[pa.RecordBatch], pass_id: int
    ) -> Iterator[Fields]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for start, count in zip(*runs(changes(nodes >> layout.row_bits))):
                shard = batch.slice(start, count)
                _, offsets = flatten_word_codes(shard)
                base_addrs = (nodes[start : start + count] << position_bits) - offsets[
                    :-1
                ]
                base_addrs = np.repeat(base_addrs, np.diff(offsets))
                for positions, hashes in seed_generator(shard):
                    selected = np.flatnonzero(
                        hashes.astype(np.uint8) % n_shares == pass_id
                    )
                    if len(selected):
                        seeds = hashes[selected] >> np.uint64(64 - seed_bits)
                        yield seeds.view(np.int64), positions[selected] + base_addrs[
                            positions[selected]
                        ]

    def find_matches(pass_id: int) -> DataFrame:
        def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for seeds, addresses in generate_seeds(batches, pass_id):
                origin = int(addresses[0])
                order = stable_argsort(seeds)
                is_first = changes(seeds[order])
                first_idx = order[is_first]
                repeat_idx = order[~(is_first & np.roll(is_first, -1))]
                yield seed_router.pack([seeds[first_idx], addresses[first_idx]], origin)
                if len(repeat_idx):
                    yield seed_router.pack(
                        [seeds[repeat_idx], addresses[repeat_idx]], origin, private=True
                    )

        def match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, chunks in groupby(
                seed_router.unpack(batches), lambda chunk: chunk[0]
            ):
                for fields in _match_first_occurrences(chunk[2] for chunk in chunks):
                    order = stable_argsort(fields[0])
                    yield match_router.pack(
                        [field[order] for field in fields], abs(bucket)
                    )

        return seed_router.deliver(
            docs.mapInArrow(pack_seeds, PARCEL_SCHEMA)
        ).mapInArrow(match_seeds, PARCEL_SCHEMA)

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(match_router.unpack(batches), lambda chunk: chunk[0]):
            addrs, first_addrs, tags = map(
                np.concatenate, zip(*(chunk[2] for chunk in chunks))
            )
            yield _build_anchor_batch(
                addrs,
                _resolve_first_occurrences(addrs, first_addrs, tags),
                width,
                position_bits,
            )

    *earlier_passes, last_pass = map(find_matches, range(n_shares))
    matches_df = reduce(DataFrame.union, map(stage, earlier_passes), last_pass)
    schema = ", ".join(
        ["node bigint", *(f"{name} array<bigint>" for name in ANCHOR_COLUMNS)]
    )
    return match_router.deliver(matches_df).mapInArrow(merge_matches, schema)
