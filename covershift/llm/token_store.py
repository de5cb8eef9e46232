"""Store token ids in raw binary shards, with a minimal perfect hash index for document lookups.

A store is a directory containing:

- ``shards/<shard>-<attempt>.bin``: the documents' little-endian token ids, concatenated.
- ``index/<part>-<attempt>.idx``: a length-prefixed perfect hash function, followed by one
  ``SLOT_DTYPE`` record per key. Keys are partitioned by CRC-32, so a lookup takes one read for the
  slot and one for the token ids, regardless of store size.
- ``catalog``: a Parquet table of all keys, with the shard files that belong to the store.
- ``store.json``: a manifest with the token id dtype and the index files. It is written last.

The key is (``doc_id``, ``copy``), where ``copy`` is the zero-based row number within a ``doc_id``.
File names include the task attempt id, and only files from attempts that Spark accepted are listed,
so executor loss and speculative execution at worst leave orphaned files.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.llm import perfect_hash
from covershift.llm.batches import (
    to_binary_array,
    changes,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    runs,
    slice_batches,
)
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    get_shuffle_partitions,
    staging,
    sanitize_text,
    with_prefix_sums,
    write_and_reload,
)
from covershift.llm.pretokens import PieceEncoder
from covershift.operators.skew import balanced_join, broadcast_if_small, with_row_number
from covershift.session import materialize
from covershift.sources.filesystem import SharedPath, resolve_filesystem

SLOT_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in ("fingerprint", "shard", "attempt", "offset", "n_tokens", "start")
    ]
)
READ_TOKENS = 2**20
STRIPE_TOKENS = 2**16

_LOCATION_FIELDS = list(SLOT_DTYPE.names[1:])
_SHARDS_PER_TASK = 10**6


def _shard_file(shard: int, attempt: int) -> str:
    return f"shards/{shard:013d}-{attempt}.bin"


def _index_file(partition: int, attempt: int) -> str:
    return f"index/{partition:06d}-{attempt}.idx"


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    fs, folder = resolve_filesystem(uri)
    return fs.open_output_stream(f"{folder}/{name}")


def _hash_keys(doc_id: pa.ChunkedArray, copy: np.ndarray) -> np.ndarray:
    tags = 2 * copy + doc_id.is_null().to_numpy()
    return np.column_stack([doc_id.fill_null(0).to_numpy(), tags]).view(np.uint64)


def _index_partition_id(n_partitions: int) -> Column:
    key_str = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.col("copy").cast("string")
    )
    return F.crc32(key_str.cast("binary")) % n_partitions


class TokenStore:
    """Reader for a completed store written by ``write_tokens``."""

    def __init__(self, spark: SparkSession, folder: str):
        root = SharedPath(spark, folder)
        manifest = json.loads((root / "store.json").read_text())
        self._folder, self._uri = str(root), root.uri
        self._id_type = np.dtype(manifest["id_type"])
        self._index_files = manifest["index_files"]
        self._functions: dict[int, tuple[perfect_hash.PerfectHash, int]] = {}

    def _open(self, name: str) -> pa.NativeFile:
        fs, folder = resolve_filesystem(self._uri)
        return fs.open_input_file(f"{folder}/{name}")

    def _locate(
        self, partition: int, keys: np.ndarray, hash_fn_cache: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slots of the ``keys`` found in one index partition."""
        if self._index_files[partition] is None:
            return np.empty(0, int), np.empty(0, SLOT_DTYPE)
        with self._open(self._index_files[partition]) as file:
            if partition not in hash_fn_cache:
                n_bytes = int.from_bytes(file.read(8), "little")
                hash_fn_cache[partition] = (
                    perfect_hash.PerfectHash(file.read(n_bytes)),
                    8 + n_bytes,
                )
            hash_fn, slots_offset = hash_fn_cache[partition]
            slot_idx = np.maximum(hash_fn.slots(keys), 0)
            first_slot = int(slot_idx.min())
            n_slots = int(np.ptp(slot_idx)) + 1
            buffer = file.read_at(
                n_slots * SLOT_DTYPE.itemsize,
                slots_offset + first_slot * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(buffer, SLOT_DTYPE)[slot_idx - first_slot]
        is_present = slots["fingerprint"] == perfect_hash.compute_fingerprints(
            keys
        ).view(np.int64)
        return np.flatnonzero(is_present), slots[is_present]

    def _read(self, locations: np.ndarray | pa.RecordBatch) -> np.ndarray:
        """Concatenate the token ids at ``locations``, coalescing reads of adjacent documents."""
        shard, attempt, offset, n_tokens = (
            np.asarray(locations[name]) for name in _LOCATION_FIELDS[:4]
        )
        bytes_per_id = self._id_type.itemsize
        output_offsets = lengths_to_offsets(n_tokens)
        chunks = []
        for first, count in zip(*runs(changes(shard, offset - output_offsets[:-1]))):
            n_bytes = (
                int(output_offsets[first + count] - output_offsets[first])
                * bytes_per_id
            )
            name = _shard_file(shard[first], attempt[first])
            with self._open(name) as file:
                chunks.append(file.read_at(n_bytes, int(offset[first]) * bytes_per_id))
            if len(chunks[-1]) != n_bytes:
                raise OSError(f"{self._folder}/{name} is shorter than the index says")
        return np.frombuffer(b"".join(chunks), self._id_type).astype("<u4")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids (None if absent) in constant time, without a Spark job."""
        key_str = f"{copy}" if doc_id is None else f"{doc_id}:{copy}"
        partition = zlib.crc32(key_str.encode()) % len(self._index_files)
        key = _hash_keys(pa.chunked_array([[doc_id]], pa.int64()), np.array([copy]))
        _, slots = self._locate(partition, key, self._functions)
        return self._read(slots) if len(slots) else None

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id``, ``copy`` and storage location of every document."""
        return spark.read.parquet(f"{self._folder}/catalog")

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Read the token ids for each (``doc_id``, ``copy``) key found in the index.

        The result has the key columns, ``start`` (the document's token offset in the store),
        ``n_tokens`` and ``ids``. ``ids`` is an array, or a binary column of little-endian uint32
        values if ``packed`` is set.
        """

        def lookup_locations(key_table: pa.Table) -> pa.Table:
            hash_keys = _hash_keys(key_table["doc_id"], key_table["copy"].to_numpy())
            rows, slots = self._locate(key_table["part"][0].as_py(), hash_keys, {})
            matched_keys = {
                name: key_table[name].take(rows) for name in ("doc_id", "copy")
            }
            return pa.table(
                matched_keys | {name: slots[name] for name in _LOCATION_FIELDS}
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, length in chunk_by_size(
                    batch["n_tokens"].to_numpy(), READ_TOKENS
                ):
                    locations = batch.slice(start, length)
                    ids = self._read(locations)
                    offsets = lengths_to_offsets(locations["n_tokens"].to_numpy())
                    column = (
                        to_binary_array(ids, offsets)
                        if packed
                        else to_list_array(ids.view("<i4"), offsets)
                    )
                    yield locations.select(output_columns).append_column("ids", column)

        def build_schema(names: list[str]) -> str:
            return ", ".join(f"{name} bigint" for name in names)

        output_columns = ["doc_id", "copy", "start", "n_tokens"]
        return (
            keys.select(F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint"))
            .distinct()
            .withColumn("part", _index_partition_id(len(self._index_files)))
            .groupBy("part")
            .applyInArrow(
                lookup_locations, build_schema(["doc_id", "copy", *_LOCATION_FIELDS])
            )
            # Locations are far smaller than their token data, so prevent partition coalescing.
            .repartition(
                get_shuffle_partitions(keys), F.floor(F.col("start") / STRIPE_TOKENS)
            )
            .sortWithinPartitions("start")
            .mapInArrow(
                read_tokens,
                f"{build_schema(output_columns)}, ids {'binary' if packed else 'array<int>'}",
            )
        )


def _write_shards(
    sorted_df: DataFrame,
    encoder: PieceEncoder,
    uri: str,
    id_type: str,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Tokenize the sorted texts, write them to shards and return each document's location."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        tokens_in_shard = 0
        for batch in slice_batches(batches):
            if tokens_in_shard >= shard_tokens:
                shard, tokens_in_shard = shard + 1, 0
            ids, offsets = encoder.encode_texts(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            tokens_in_shard += len(ids)
            yield shard, batch["doc_id"], ids, np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        for shard, slices in groupby(encode_batches(batches), key=lambda item: item[0]):
            tokens_written = 0
            with _open_output_stream(uri, _shard_file(shard, attempt)) as file:
                for _, doc_id, ids, n_tokens in slices:
                    file.write(ids)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_id,
                            "shard": np.full(len(doc_id), shard),
                            "attempt": np.full(len(doc_id), attempt),
                            "offset": tokens_written
                            + lengths_to_offsets(n_tokens)[:-1],
                            "n_tokens": n_tokens,
                        }
                    )
                    tokens_written += len(ids)

    columns = ("doc_id", "shard", "attempt", "offset", "n_tokens")
    return sorted_df.mapInArrow(
        write_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def _sorted(docs: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    order_columns = [F.struct(*order).alias("order")] if order else []
    text = sanitize_text().alias("text")
    sort_keys = ["order", *DOC_KEY_COLUMNS] if order else DOC_KEY_COLUMNS
    df = docs.select(
        *order_columns, *key_columns(), F.col("doc_id").cast("bigint"), text
    )
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys)
    )


def _build_catalog(locations: DataFrame) -> DataFrame:
    """Add each document's global token offset (``start``) and ``copy`` number."""
    shards = locations.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shards = broadcast_if_small(
        with_prefix_sums(shards, ["shard"], ids_before=F.col("ids"))
    )
    # Wrap the join key in a struct to make the join null-safe.
    locations = locations.withColumn("id", F.struct("doc_id"))
    start = F.col("ids_before") + F.col("offset")
    catalog = locations.join(shards, "shard").withColumns(
        {"start": start, "nth": F.lit(1)}
    )
    duplicate_ids = materialize(
        locations.groupBy("id").count().where(F.col("count") > 1)
    )
    if not duplicate_ids.isEmpty():
        unique_df, duplicates_df = (
            balanced_join(catalog, duplicate_ids, ["id"], ["start"], how)
            for how in ("anti", "semi")
        )
        catalog = unique_df.unionByName(
            with_row_number(duplicates_df.drop("nth"), "nth", ["start"], ["id"])
        )
    return catalog.select(
        "doc_id", (F.col("nth").cast("bigint") - 1).alias("copy"), *_LOCATION_FIELDS
    )


def _write_index(catalog: DataFrame, uri: str, part_keys: int) -> list[str | None]:
    """Write one index file per partition of about ``part_keys`` keys and return the file names."""

    def write_partition(entries: pa.Table) -> pa.Table:
        keys = _hash_keys(entries["doc_id"], entries["copy"].to_numpy())
        hash_fn_bytes = perfect_hash.build_perfect_hash(keys)
        slot_idx = perfect_hash.PerfectHash(hash_fn_bytes).slots(keys)
        slots = np.empty(len(keys), SLOT_DTYPE)
        slots["fingerprint"][slot_idx] = perfect_hash.compute_fingerprints(keys).view(
            np.int64
        )
        for field in _LOCATION_FIELDS:
            slots[field][slot_idx] = entries[field].to_numpy()
        partition = entries["part"][0].as_py()
        name = _index_file(partition, TaskContext.get().taskAttemptId())
        with _open_output_stream(uri, name) as file:
            file.write(
                len(hash_fn_bytes).to_bytes(8, "little")
                + hash_fn_bytes
                + slots.tobytes()
            )
        return pa.table({"part": [partition], "name": [name]})

    n_partitions = catalog.count() // part_keys + 1
    grouped = catalog.withColumn("part", _index_partition_id(n_partitions)).groupBy(
        "part"
    )
    file_names = dict(
        grouped.applyInArrow(write_partition, "part bigint, name string").collect()
    )
    return [file_names.get(partition) for partition in range(n_partitions)]


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = 2**28,
    part_keys: int = 2**17,
    order: Sequence[Column | str] = (),
) -> TokenStore:
    """Tokenize each text, append ``end_id`` and write a store sorted by ``order``, then ``doc_id``.

    Token ids are stored as uint16 if they all fit, otherwise as uint32. A new shard starts after
    about ``shard_tokens`` tokens, and documents never span shards. Null text is treated as empty
    and stored as just ``end_id``. Every row is stored: ties on both sort keys are broken by text
    hash, and null ids sort last. Other columns are ignored, and empty input produces an empty
    store. ``folder`` must be empty or not yet exist.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    encoder = PieceEncoder(spark, tokenizer_path)
    id_type = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"
    for name in ("shards", "index"):
        (root / name).make_folder()
    with staging(spark) as stage:
        sorted_df = _sorted(docs, order)
        locations = stage(
            _write_shards(sorted_df, encoder, root.uri, id_type, end_id, shard_tokens)
        )
        catalog = write_and_reload(_build_catalog(locations), f"{root}/catalog")
    index_files = _write_index(catalog, root.uri, part_keys)
    manifest = {"id_type": id_type, "end_id": end_id, "index_files": index_files}
    (root / "store.json").create_text(json.dumps(manifest))
    return TokenStore(spark, folder)
