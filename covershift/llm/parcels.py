"""Shuffle large numbers of tiny records by packing them by bucket into binary rows (parcels).

If a task writes to too many buckets, each parcel ends up holding a single record. To limit this
fan-out, records are first shuffled to a coarse bucket and repacked there, over as many rounds as
needed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import (
    to_binary_array,
    changes,
    flatten_bytes,
    uint64_windows,
    runs,
)

PARCEL_SCHEMA = "bucket bigint, origin bigint, records binary"
FAN_OUT_BITS = 12
CHUNK_BYTES = 2**24

Fields = Sequence[np.ndarray]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys, using a much faster value sort."""
    index_bits = len(keys).bit_length()
    shift = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = np.sort(keys >> shift << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )
    return order[np.argsort(keys[order], kind="stable")] if shift else order


@dataclass(frozen=True)
class BucketRouter:
    """Routes records of integer fields, with bit widths given by ``field_bits``, to buckets.

    The leading ``bucket_bits`` of the first field are the bucket id. Within a bucket, parcels are
    sorted by ``origin``, and origins that differ only in their lowest ``origin_bits`` are treated
    as one sender. A private parcel has a negative bucket id that is unique to its origin.
    """

    field_bits: Sequence[int]
    bucket_bits: int
    origin_bits: int
    n_tasks: int

    @property
    def _prefixes(self) -> list[int]:
        """Length in bits of the bucket prefix for each shuffle round."""
        n_rounds = max(math.ceil(self.bucket_bits / FAN_OUT_BITS), 1)
        return [
            self.bucket_bits * (round_idx + 1) // n_rounds
            for round_idx in range(n_rounds)
        ]

    @property
    def _widths(self) -> list[int]:
        """Byte width of each field, excluding the prefix implied by the first-round bucket."""
        key_bits, *value_bits = self.field_bits
        return [
            math.ceil(bits / 8) for bits in (key_bits - self._prefixes[0], *value_bits)
        ]

    def pack(
        self, fields: Fields, origin: int, round_idx: int = 0, private: bool = False
    ) -> pa.RecordBatch:
        """Pack one or more records into parcels.

        Records must be in ascending order of their first field unless ``private`` is set.
        """
        buckets = fields[0] >> (self.field_bits[0] - self._prefixes[round_idx])
        buckets = np.full_like(buckets, ~origin) if private else buckets
        starts, _ = runs(changes(buckets))
        columns = [
            f[:, None].view(np.uint8)[:, :n] for f, n in zip(fields, self._widths)
        ]
        offsets = np.append(starts, len(buckets)) * sum(self._widths)
        records = to_binary_array(np.hstack(columns).ravel(), offsets)
        return pa.record_batch(
            {
                "bucket": buckets[starts],
                "origin": np.full(len(starts), origin),
                "records": records,
            }
        )

    def unpack(
        self, batches: Iterable[pa.RecordBatch], round_idx: int = -1
    ) -> Iterator[tuple[int, int, Fields]]:
        """Decode shuffled parcels in bounded chunks, yielding (bucket, first origin, fields)."""
        buffer, n_bytes, key = [], 0, None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            senders = batch["senders"].to_numpy()
            for start, count in zip(*runs(changes(buckets, senders))):
                if buffer and (
                    key != (buckets[start], senders[start]) or n_bytes > CHUNK_BYTES
                ):
                    yield self._opened(buffer, round_idx)
                    buffer, n_bytes = [], 0
                buffer.append(batch.slice(start, count))
                key = (buckets[start], senders[start])
                n_bytes = n_bytes + buffer[-1].nbytes
        if buffer:
            yield self._opened(buffer, round_idx)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle parcels so that each bucket's are contiguous in one partition, for ``unpack``."""
        for round_idx in range(len(self._prefixes) - 1):
            parcels = self._relayed(parcels, round_idx)
        shuffled = parcels.repartition(self.n_tasks, "bucket")
        return shuffled.sortWithinPartitions("bucket", "origin").withColumn(
            "senders", F.lit(0)
        )

    def _relayed(self, parcels: DataFrame, round_idx: int) -> DataFrame:
        """Shuffle by coarse bucket and group of adjacent senders, then repack into finer buckets."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, origin, fields in self.unpack(batches, round_idx):
                order = stable_argsort(fields[0])
                yield self.pack(
                    [field[order] for field in fields],
                    origin,
                    round_idx + 1,
                    bucket < 0,
                )

        sender_group = F.shiftright(
            "origin", min(self.origin_bits + self._prefixes[round_idx], 63)
        )
        return (
            parcels.withColumn("senders", sender_group)
            .repartition(self.n_tasks, "bucket", "senders")
            .sortWithinPartitions("bucket", "origin")
            .mapInArrow(repack, PARCEL_SCHEMA)
        )

    def _opened(
        self, parcels: list[pa.RecordBatch], round_idx: int
    ) -> tuple[int, int, Fields]:
        bucket, origin = (parcels[0][name][0].as_py() for name in ("bucket", "origin"))
        data = np.concatenate([flatten_bytes(batch["records"])[0] for batch in parcels])
        words = uint64_windows(data)
        stride = sum(self._widths)
        fields = []
        for start, width in zip(np.cumsum([0, *self._widths]), self._widths):
            values = words[start::stride][: len(data) // stride] & np.uint64(
                256**width - 1
            )
            fields.append(values.view(np.int64))
        fields[0] |= max(bucket, 0) << (self.field_bits[0] - self._prefixes[round_idx])
        return bucket, origin, fields
