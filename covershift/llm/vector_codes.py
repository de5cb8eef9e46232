"""Product quantization of vectors to one byte per subvector, using exact integer arithmetic.

The nearest centroid for each subvector is found with the slicing method from Nene and Nayar, "A
simple algorithm for nearest neighbor search in high dimensions" (1997). The distance to an initial
guess sets the search radius. Any centroid at least as close is within that radius in every
dimension, which corresponds to a range of the centroids sorted by that dimension. The ranges are
represented as bitmasks and ANDed, and distances are computed only for the remaining candidates.

Each training iteration is a single pass that shuffles no vectors: tasks emit only per-centroid
partial sums, so the collected result is the size of the codebooks.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import to_binary_array, changes, runs
from covershift.llm.frames import staging

MAX_ENTRIES = 256

_MASK_BITS = 64
# Size budget per batch slice: rows * components * candidate centroids in the worst case.
_SLICE_CELLS = 2**22


class SlicedCodebook:
    """One subspace's centroids, sorted along each dimension with a bitmask for every prefix."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._order = np.argsort(entries.T, axis=1, kind="stable")
        self._sorted = np.take_along_axis(entries.T, self._order, axis=1)
        n_bits = math.ceil(len(entries) / _MASK_BITS) * _MASK_BITS
        one_hot = np.packbits(
            np.eye(len(entries), n_bits, dtype=bool), axis=1, bitorder="little"
        )
        prefixes = np.bitwise_or.accumulate(
            one_hot.view(np.uint64)[self._order], axis=1
        )
        self._prefixes = np.pad(prefixes, [(0, 0), (1, 0), (0, 0)])

    def _errors(self, points: np.ndarray, indexes: np.ndarray) -> np.ndarray:
        residuals = points - self._entries[indexes]
        return np.einsum("ij,ij->i", residuals, residuals)

    def radii(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to the closer centroid bracketing it on the widest axis."""
        widest_dim = np.ptp(self._sorted, axis=1).argmax()
        upper = np.searchsorted(self._sorted[widest_dim], points[:, widest_dim])
        guesses = (
            self._order[widest_dim].take(pos, mode="clip") for pos in (upper - 1, upper)
        )
        errors = np.minimum(*(self._errors(points, guess) for guess in guesses))
        return np.ceil(np.sqrt(errors)).astype(np.int64)

    def candidates(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (point, centroid) index pairs within the point's radius on every axis."""
        masks = np.repeat(self._prefixes[0, -1:], len(points), axis=0)
        for values, prefixes, centres in zip(self._sorted, self._prefixes, points.T):
            low = np.searchsorted(values, centres - radii)
            high = np.searchsorted(values, centres + radii, "right")
            masks &= prefixes[high] ^ prefixes[low]
        return np.nonzero(
            np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        rows, indexes = self.candidates(points, self.radii(points))
        errors = self._errors(points[rows], indexes)
        min_errors = np.minimum.reduceat(errors, runs(changes(rows))[0])
        best = np.flatnonzero(errors == min_errors[rows])
        return indexes[best[changes(rows[best])]], min_errors


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, with ``entries`` indexed by subspace, centroid and dimension.

    A component ``x`` is quantized to ``floor(scale * x)``.
    """

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Fingerprint the codebooks by hashing all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def _quantize_vectors(
    vectors: DataFrame, scale: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Quantize valid vectors to integer ``components`` and pack ``keep_cols`` into ``row``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    components = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    valid_vectors = vectors.where(is_finite)
    return valid_vectors.select(
        F.struct(*keep_cols).alias("row"), components.alias("components")
    )


def _parts(components: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """Zero-pad the vectors and split them into subvectors, indexed by subspace, row, dimension."""
    sizes = components.value_lengths().to_numpy()
    values = components.flatten().to_numpy()
    if sizes.max(initial=0) > n_parts * width:
        raise ValueError(
            f"The codebooks are for vectors of at most {n_parts * width} components"
        )
    limit = math.isqrt((2**63 - 1) // (n_parts * width)) // 2
    if values.min(initial=0) < -limit or values.max(initial=0) > limit:
        raise ValueError(
            "Squared distances would not fit 64 bits; choose a smaller scale"
        )
    padded = np.zeros((len(sizes), n_parts * width), np.int64)
    padded[np.arange(n_parts * width) < sizes[:, None]] = values
    return np.ascontiguousarray(padded.reshape(-1, n_parts, width).swapaxes(0, 1))


def _assign_centroids(
    batches: Iterable[pa.RecordBatch], entries: np.ndarray
) -> Iterator[tuple]:
    """Yield batch slices with their subvectors, nearest centroid indexes and squared errors."""
    n_parts, _, width = entries.shape
    codebooks = [*map(SlicedCodebook, entries)]
    slice_size = _SLICE_CELLS // max(entries.size, 1) + 1
    for batch in batches:
        if not entries.size:
            raise ValueError(
                "Codebooks that were trained on no vectors cannot encode any"
            )
        for start in range(0, len(batch), slice_size):
            rows = batch.slice(start, slice_size)
            subvectors = _parts(rows["components"], n_parts, width)
            indexes, errors = zip(*map(SlicedCodebook.nearest, codebooks, subvectors))
            yield rows, subvectors, np.array(indexes), np.array(errors)


def _update_centroids(staged: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Set each centroid to the floored mean of its subvectors. Empty clusters are unchanged."""
    entries = codebooks.entries
    n_parts, n_entries, width = entries.shape
    shape = n_parts, n_entries, width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for _, subvectors, indexes, _ in _assign_centroids(batches, entries):
            for total, points, assignments in zip(totals, subvectors, indexes):
                for position, values in enumerate([*points.T, 1]):
                    np.add.at(total[:, position], assignments, values)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})

    partials = staged.select("components").mapInArrow(
        sum_partition, "cell bigint, total bigint"
    )
    cells, values = partials.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(shape, np.int64)
    totals.flat[cells.to_numpy()] = values.to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks, entries=np.where(counts, sums // np.maximum(counts, 1), entries)
    )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    passes: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train a k-means codebook for each of ``n_parts`` equal-width subspaces of ``embedding``.

    Centroids are initialised from the rows with the smallest ``vec_id``, with nulls last and ties
    broken by vector. With fewer rows than ``n_entries`` there are fewer centroids, and none for
    empty input.

    Null vectors and vectors containing null or non-finite values are skipped. Rows are not
    deduplicated. Short and empty vectors are zero-padded to the maximum length, rounded up to a
    multiple of ``n_parts``. Other columns are ignored. Components large enough to overflow 64-bit
    squared distances raise an error.
    """
    if n_parts < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code needs a part, and a part from 1 to {MAX_ENTRIES} entries"
        )
    with staging(vectors.sparkSession) as stage:
        staged = stage(_quantize_vectors(vectors, scale, ["vec_id"]))
        max_length = staged.agg(F.max(F.size("components"))).first()[0] or 1
        seed_rows = staged.orderBy(F.asc_nulls_last("row.vec_id"), "components").limit(
            n_entries
        )
        seeds = seed_rows.toArrow()["components"].combine_chunks()
        codebooks = Codebooks(
            _parts(seeds, n_parts, math.ceil(max_length / n_parts)), scale
        )
        for _ in range(passes if len(seeds) else 0):
            codebooks = _update_centroids(staged, codebooks)
        return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep_cols: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Encode each valid vector, returning ``keep_cols``, its ``code`` and its squared ``error``.

    A code has one byte per subvector: the index of the nearest centroid (lowest on ties).
    Rows are filtered and padded as in ``train_codebooks``. No shuffle is required.
    """
    entries = codebooks.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, indexes, errors in _assign_centroids(batches, entries):
            offsets = np.arange(len(rows) + 1) * len(entries)
            codes = to_binary_array(indexes.T.astype(np.uint8).ravel(), offsets)
            yield pa.record_batch(
                {"row": rows["row"], "code": codes, "error": errors.sum(axis=0)}
            )

    quantized = _quantize_vectors(vectors, codebooks.scale, keep_cols)
    schema = quantized.select("row").schema.add("code", "binary").add("error", "long")
    return quantized.mapInArrow(encode, schema).select("row.*", "code", "error")
