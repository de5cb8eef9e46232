"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Based on Huang et al., "Query-aware locality-sensitive hashing" (2015). The index stores one sorted
array per random projection of the unit vectors. A vector collides with a query in a projection if
it falls in a window centred on the query's value. Vectors that reach the collision threshold become
candidates and are scored exactly. Virtual rehashing expands each window radius by radius, counting
only the newly covered entries, until the top k candidates lie within the radius.

The index is built once and sharded by the signs of the projections, so all of a vector's collisions
are counted in one task. A query searches its home shard first to bound its radius, then traverses a
tree of per-shard value ranges to prune the shards that its windows do not overlap.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covershift.llm.batches import to_binary_array, flatten_bytes, to_list_array
from covershift.llm.frames import (
    skew_safe_join,
    get_shuffle_partitions,
    write_and_reload,
)
from covershift.operators.skew import balanced_join, with_row_number
from covershift.session import materialize, temporary_folder
from covershift.sources.filesystem import SharedPath

# Search radii, spaced most densely where distances between high-dimensional unit vectors cluster.
RADII = (1 / 64, 1 / 16, 0.25, 0.7, 1.0, 1.12, 1.3, 1.6, math.inf)
HALF_WINDOW = 1.2
# The expected collision count of a vector exactly at the radius exceeds the threshold by this many
# standard deviations, giving 98% recall at the radius and higher recall inside it.
MARGIN = 2.0
# A vector exactly at the radius projects at least this many radii away with probability 6e-7.
FAR = 5.0
FAN_OUT = 16

_CELL_BITS = 62
_NODE_KEY = ["dimensions", "node"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Projections:
    """Seeded random projections. More of them mean more collision counting but fewer candidates."""

    count: int = 96
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(HALF_WINDOW / math.sqrt(2))
        stddev = math.sqrt(self.count * collision_prob * (1 - collision_prob))
        return max(int(self.count * collision_prob - MARGIN * stddev), 1)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors, returning one row of values per vector."""
        rng = np.random.default_rng(self.seed)
        return (vectors @ rng.standard_normal((vectors.shape[1], self.count))).astype(
            np.float32
        )

    def sort(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted projected values and their row indices, one column per projection."""
        values = self.of(vectors)
        rows = np.argsort(values, axis=0)
        return np.take_along_axis(values, rows, axis=0), rows.astype(np.uint16)


class Cursors:
    """Tracks each query's window bounds and collision counts in one shard's sorted arrays."""

    def __init__(
        self, values: np.ndarray, rows: np.ndarray, centres: np.ndarray, threshold: int
    ):
        self._values = np.ascontiguousarray(values.T)
        self._rows = rows.T.ravel()
        self._centres = centres
        self._threshold = threshold
        self._low = self._places(centres, "left")
        self._high = self._low.copy()
        self._counts = np.zeros(
            (len(centres), len(rows)), np.min_scalar_type(rows.shape[1])
        )
        self.n_visited = 0

    def _places(self, bounds: np.ndarray, side: str) -> np.ndarray:
        indices = [
            values.searchsorted(keys, side)
            for values, keys in zip(self._values, bounds.T)
        ]
        return np.transpose(indices) + np.arange(
            0, len(self._rows), self._values.shape[1]
        )

    def widen(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Expand each query's windows to its radius and yield rows that newly reach the threshold."""
        centres = self._centres[queries]
        delta = np.float32(HALF_WINDOW * radii[:, None])
        low = self._places(centres - delta, "left")
        high = self._places(centres + delta, "right")
        starts = np.hstack([low, self._high[queries]])
        ends = np.hstack([self._low[queries], high])
        self._low[queries], self._high[queries] = low, high
        for query, lower, upper in zip(queries, starts.tolist(), ends.tolist()):
            visited = np.concatenate(
                [self._rows[start:end] for start, end in zip(lower, upper)]
            )
            self.n_visited += len(visited)
            counts = self._counts[query]
            was_below = counts < self._threshold
            counts += np.bincount(visited, minlength=len(counts)).astype(counts.dtype)
            yield np.flatnonzero(was_below & (counts >= self._threshold))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _scale_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling keeps the squares in range."""
    vectors = _to_matrix(table["embedding"]).astype(float)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors, norms = _scale_vectors(table)
    return vectors / norms[:, None]


def index_shard(vectors: pa.Table, projections: Projections) -> pa.Table:
    """Sort a shard by id and append its sorted projection arrays.

    In row ``i``, ``values`` and ``rows`` hold the ``i``-th entry of every projection's array.
    """
    vectors = vectors.sort_by("vec_id")
    values, rows = projections.sort(_normalize_vectors(vectors))
    offsets = np.arange(len(vectors) + 1) * projections.count
    vectors = vectors.append_column("values", to_list_array(values.ravel(), offsets))
    return vectors.append_column("rows", to_binary_array(rows.ravel(), offsets))


def search_shard(
    shard: pa.Table, block: pa.Table, k: int, projections: Projections
) -> tuple[pa.Table, int]:
    """Search ``shard`` for each query's ``k`` nearest neighbours, up to the query's ``radius``.

    Returns the matches and the number of index entries scanned.
    """
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    (vectors, norms), (queries, query_norms) = _scale_vectors(shard), _scale_vectors(
        block
    )
    order = (
        flatten_bytes(shard["rows"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(shard), -1)
    )
    centres = projections.of(_normalize_vectors(block))
    cursors = Cursors(
        _to_matrix(shard["values"]), order, centres, projections.threshold
    )
    nearest = [np.empty(0, int)] * len(block)
    scores = [np.empty(0)] * len(block)
    max_radii = block["radius"].to_numpy().copy()
    active_queries = np.arange(len(block))
    for radius in RADII:
        radii = np.minimum(max_radii[active_queries], radius)
        for query, rows in zip(active_queries, cursors.widen(active_queries, radii)):
            if len(rows := rows[ids[rows] != query_ids[query]]):
                products = (vectors[rows] * queries[query]).sum(axis=1)
                cosines = np.append(
                    scores[query], products / (norms[rows] * query_norms[query])
                )
                rows = np.append(nearest[query], rows)
                top_k = np.lexsort([rows, -cosines])[:k]
                nearest[query], scores[query] = rows[top_k], cosines[top_k]
                if len(top_k) == k:
                    kth_distance = math.sqrt(max(2 - 2 * cosines[top_k[-1]], 1e-12))
                    max_radii[query] = min(max_radii[query], kth_distance)
        if not len(active_queries := active_queries[max_radii[active_queries] > radii]):
            break
    result_query_ids = np.repeat(query_ids, [len(rows) for rows in nearest])
    columns = [result_query_ids, ids[np.concatenate(nearest)], np.concatenate(scores)]
    return pa.table(columns, _RESULT_SCHEMA), cursors.n_visited


def _assign_cells(vectors: DataFrame, projections: Projections) -> DataFrame:
    """Return one valid vector per id, with its projections (``centre``) and sign bits (``cell``)."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dimensions"].to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                centres = projections.of(_normalize_vectors(pa.table(rows)))
                signs = centres[:, :_CELL_BITS] > 0
                cells = signs @ 2 ** np.arange(signs.shape[1])[::-1]
                centre_col = to_list_array(
                    centres.ravel(), np.arange(len(rows) + 1) * projections.count
                )
                yield rows.append_column("cell", pa.array(cells)).append_column(
                    "centre", centre_col
                )

    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .where(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )
    columns = [
        *map(" ".join, valid_vectors.dtypes),
        "cell bigint",
        "centre array<float>",
    ]
    return valid_vectors.mapInArrow(project, ", ".join(columns))


def _compute_shard_ranges(shards: DataFrame) -> DataFrame:
    """Compute each shard's projection bounds (``lows``, ``highs``) and cell range.

    The cell range is ``(after, until]``. ``copies_before`` is a lower bound on the number of
    duplicates with smaller ids that every vector in the shard has.
    """
    digests = F.min("digest"), F.max("digest")
    stats = materialize(
        shards.groupBy(*_NODE_KEY).agg(
            F.min_by("values", "vec_id").alias("lows"),
            F.max_by("values", "vec_id").alias("highs"),
            F.max("cell").alias("cell"),
            F.when(digests[0] == digests[1], digests[0]).alias("only_vector"),
            F.count("*").alias("size"),
        )
    )
    summary = F.struct("cell", "only_vector", "size")
    previous = stats.select(
        "dimensions", (F.col("node") + 1).alias("node"), summary.alias("previous")
    )
    following = stats.select(
        "dimensions", (F.col("node") - 1).alias("node"), summary.alias("next")
    )
    duplicates_previous = F.col("only_vector") == F.col("previous.only_vector")
    return (
        stats.join(previous, _NODE_KEY, "left")
        .join(following, _NODE_KEY, "left")
        .select(
            *_NODE_KEY,
            "lows",
            "highs",
            F.coalesce("previous.cell", F.lit(-1)).alias("after"),
            F.when(F.isnull("next"), 2**_CELL_BITS)
            .otherwise(F.col("cell"))
            .alias("until"),
            F.when(duplicates_previous, F.col("previous.size"))
            .otherwise(0)
            .alias("copies_before"),
        )
    )


def _parent_node() -> Column:
    return F.floor(F.col("node") / FAN_OUT).alias("node")


def _compute_parent_ranges(ranges: DataFrame) -> DataFrame:
    def merge_bounds(name: str, op) -> Column:
        bounds = F.collect_list(name)
        return F.aggregate(
            bounds, bounds[0], lambda a, b: F.zip_with(a, b, lambda x, y: op(x, y))
        )

    return ranges.groupBy("dimensions", _parent_node()).agg(
        merge_bounds("lows", F.least).alias("lows"),
        merge_bounds("highs", F.greatest).alias("highs"),
        F.min("after").alias("after"),
        F.max("until").alias("until"),
        F.min("copies_before").alias("copies_before"),
    )


class NeighbourIndex:
    """An index persisted by ``build_index`` that can be reused across searches."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = json.loads(SharedPath(spark, f"{folder}/index.json").read_text())
        self._projections = Projections(**metadata["projections"])
        self._n_levels = metadata["n_levels"]
        self._shards = spark.read.parquet(f"{folder}/shards").drop("cell", "digest")
        self._ranges = spark.read.parquet(f"{folder}/ranges")

    def search(
        self, queries: DataFrame, k: int = 5, block_rows: int = 512
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, as in ``find_nearest_neighbours``.

        Each task searches one shard for a block of about ``block_rows`` queries.
        """
        cell, score = F.col("cell"), F.col("score")
        queries = _assign_cells(queries, self._projections).withColumn(
            "radius", F.lit(math.inf)
        )
        home_probes = self._routed(
            queries, (F.col("after") < cell) & (cell <= F.col("until"))
        )
        home_hits = materialize(self._searched(home_probes, k, block_rows))
        kth_distance = F.sqrt(F.greatest(2 - 2 * F.min(score), F.lit(1e-12)))
        bounds = home_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, kth_distance).alias("bound")
        )
        bounded_queries = home_probes.join(bounds, "vec_id", "left").withColumns(
            {"radius": F.coalesce("bound", "radius"), "home": F.col("node")}
        )
        probes = self._routed(
            bounded_queries, self._is_touched() & (F.col("copies_before") <= k)
        )
        other_hits = self._searched(
            probes.where(F.col("node") != F.col("home")), k, block_rows
        )
        rank_window = Window.partitionBy("query_id").orderBy(score.desc(), "vec_id")
        return (
            home_hits.union(other_hits)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                score,
            )
            .where(F.col("rank") <= k)
        )

    def _is_touched(self) -> Column:
        """Return whether a node's ranges could contain a candidate within the query's ``radius``."""

        def count_within(n_radii: float) -> Column:
            def is_near(range_: Column) -> Column:
                low, high, centre = (
                    range_[name] for name in ("lows", "highs", "centre")
                )
                return F.greatest(low - centre, centre - high) <= n_radii * F.col(
                    "radius"
                )

            return F.size(F.filter(F.arrays_zip("lows", "highs", "centre"), is_near))

        can_reach_threshold = count_within(HALF_WINDOW) >= self._projections.threshold
        return (count_within(FAR) == self._projections.count) & can_reach_threshold

    def _routed(self, queries: DataFrame, predicate: Column) -> DataFrame:
        """Route queries down the range tree, following the nodes that satisfy ``predicate``.

        Returns one row per query and shard ``node`` reached.
        """
        probes = queries.withColumn("node", F.lit(0).cast("bigint"))
        for level in reversed(range(self._n_levels)):
            children = self._ranges.where(F.col("level") == level)
            children = children.withColumn(
                "parent", F.struct("dimensions", _parent_node())
            )
            frontier = probes.withColumn("parent", F.struct(*_NODE_KEY)).drop("node")
            joined = skew_safe_join(
                frontier, children.drop("dimensions"), "parent", ["vec_id"], "inner"
            )
            probes = materialize(joined.where(predicate).select(*probes.columns))
        return probes

    def _searched(self, probes: DataFrame, k: int, block_rows: int) -> DataFrame:
        projections = self._projections
        tile_key = [*_NODE_KEY, "block"]

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(block):
                return _RESULT_SCHEMA.empty_table()
            return search_shard(shard, block, k, projections)[0]

        def group_by_tile(df: DataFrame, block: Column):
            tiles = balanced_join(df, block_counts, _NODE_KEY, ["vec_id"]).withColumn(
                "block", block
            )
            return tiles.repartition(get_shuffle_partitions(df), *tile_key).groupBy(
                *tile_key
            )

        n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
        block_counts = materialize(probes.groupBy(*_NODE_KEY).agg(n_blocks))
        shards = group_by_tile(
            self._shards, F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        blocks = group_by_tile(
            probes.drop("centre"), F.pmod(F.xxhash64("vec_id"), "n_blocks")
        )
        result_schema = "query_id bigint, vec_id bigint, score double"
        return shards.cogroup(blocks).applyInArrow(search, result_schema)


def build_index(
    vectors: DataFrame,
    folder: str,
    projections: Projections = Projections(),
    shard_rows: int = 8192,
) -> NeighbourIndex:
    """Index the valid rows of ``vectors`` and write the index to ``folder``, which must be unused."""
    if not 1 <= shard_rows <= 2**16:
        raise ValueError("A shard holds from 1 to 65,536 vectors")
    hashed = _assign_cells(vectors, projections).drop("centre")
    hashed = materialize(hashed.withColumn("digest", F.xxhash64("embedding")))
    sharded = with_row_number(
        hashed, "node", ["cell", "digest", "vec_id"], ["dimensions"]
    )
    sharded = sharded.withColumn("node", F.floor((F.col("node") - 1) / shard_rows))
    columns = [*map(" ".join, sharded.dtypes), "values array<float>", "rows binary"]
    by_shard = sharded.repartition(get_shuffle_partitions(sharded), *_NODE_KEY).groupBy(
        *_NODE_KEY
    )
    indexed = by_shard.applyInArrow(
        lambda rows: index_shard(rows, projections), ", ".join(columns)
    )
    levels = [
        materialize(
            _compute_shard_ranges(write_and_reload(indexed, f"{folder}/shards"))
        )
    ]
    last_shard = levels[0].agg(F.max("node")).first()[0] or 0
    while FAN_OUT ** len(levels) <= last_shard:
        levels.append(_compute_parent_ranges(levels[-1]))
    tree = (
        ranges.withColumn("level", F.lit(level)) for level, ranges in enumerate(levels)
    )
    write_and_reload(reduce(DataFrame.unionByName, tree), f"{folder}/ranges")
    metadata = {"projections": asdict(projections), "n_levels": len(levels)}
    SharedPath(vectors.sparkSession, f"{folder}/index.json").create_text(
        json.dumps(metadata)
    )
    return NeighbourIndex(vectors.sparkSession, folder)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: Projections = Projections(),
    shard_rows: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Returns
    ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    A query never matches its own id, ties are broken by the smaller id, and all candidates are
    returned if there are fewer than ``k``. Only vectors of the same dimension are compared. Rows
    are dropped if the id is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    Empty input produces an empty result.
    """
    with temporary_folder(vectors.sparkSession) as folder:
        index = build_index(vectors, folder, projections, shard_rows)
        return materialize(index.search(queries, k, block_rows))
