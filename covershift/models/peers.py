"""Exact k-nearest-neighbor search over county class mixes, without an all-pairs comparison.

A k-d tree partitions the feature space into cells with roughly equal numbers of counties. Each
county's own cell is searched first, giving an upper bound on the distance to its k-th neighbor.
Other cells are searched only if they are closer than that bound. This never prunes a closer
candidate, so the resulting distances are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.session import materialize

CELL_SIZE = 512
_SAMPLE_PER_CELL = 16
_MAX_DEPTH = 16
_DISTANCES_IN_MEMORY = 4_000_000
_PEERS_SCHEMA = "peers array<struct<distance: double, peer_id: string>>"

# The splits form a binary tree in heap order. Each row is (dimension, threshold, tiebreaker); the
# tiebreaker distributes counties with identical class mixes across cells.
KdTreeSplits = np.ndarray


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["shares"]).to_numpy().reshape(len(table), -1)


def _build_median_splits(sample: pa.Table, depth: int) -> KdTreeSplits:
    """Build ``depth`` levels of median splits, each on the node's highest-variance dimension."""
    splits = np.zeros((2**depth - 1, 3))
    if not len(splits):
        return splits
    points = _to_feature_matrix(sample)
    tiebreakers = sample["tie"].to_numpy()
    rows_by_node = {0: np.arange(len(points))}
    for node in range(len(splits)):
        rows = rows_by_node.pop(node)
        if len(rows):
            dimension = points[rows].var(axis=0).argmax()
            rows = rows[np.lexsort((tiebreakers[rows], points[rows, dimension]))]
            median_row = rows[len(rows) // 2]
            splits[node] = (
                dimension,
                points[median_row, dimension],
                tiebreakers[median_row],
            )
        rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = np.split(
            rows, [len(rows) // 2]
        )
    return splits


def _find_cells_in_radius(
    batch: pa.RecordBatch, radii: np.ndarray, splits: KdTreeSplits
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, cell) pairs for each row's own cell and all cells closer than its radius."""
    points = _to_feature_matrix(batch)
    tiebreakers = batch["tie"].to_numpy()
    row = np.arange(len(points))
    node = np.zeros(len(points), int)
    gaps = np.zeros(points.shape)
    while node[0] < len(splits):
        dimension = splits[node, 0].astype(int)
        value = splits[node, 1]
        tiebreaker = splits[node, 2]
        offset = points[row, dimension] - value
        is_above = (offset > 0) | ((offset == 0) & (tiebreakers[row] >= tiebreaker))
        far_gaps = gaps.copy()
        far_gaps[np.arange(len(row)), dimension] = offset
        in_range = np.linalg.norm(far_gaps, axis=1) < radii[row]
        node = np.concatenate(
            [2 * node + 1 + is_above, (2 * node + 2 - is_above)[in_range]]
        )
        row = np.concatenate([row, row[in_range]])
        gaps = np.concatenate([gaps, far_gaps[in_range]])
    return row, node


def _find_nearest_neighbors(
    query_table: pa.Table, candidates: pa.Table, k: int
) -> pa.ListArray:
    """Return the ``k`` nearest candidates for each query row, in no particular order."""
    k = min(k, len(candidates))
    queries = _to_feature_matrix(query_table)
    points = _to_feature_matrix(candidates)
    centred, top_k_chunks = points - points[0], []
    for chunk in np.array_split(
        queries, 1 + len(queries) * len(points) // _DISTANCES_IN_MEMORY
    ):
        distance_scores = (centred**2).sum(axis=1) - 2 * (chunk - points[0]) @ centred.T
        top_k_chunks.append(np.argpartition(distance_scores, k - 1, axis=1)[:, :k])
    top_k = np.concatenate(top_k_chunks)
    distances = np.linalg.norm(queries[:, None, :] - points[top_k], axis=2)
    ids = candidates["unit_id"].combine_chunks().take(top_k.ravel())
    peers = pa.StructArray.from_arrays(
        [distances.ravel(), ids], ["distance", "peer_id"]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, top_k.size + 1, k, dtype=np.int32), peers
    )


def _fit_kd_tree(points: DataFrame, cell_size: int) -> KdTreeSplits:
    """Fit splits on a sample whose size is bounded by ``_MAX_DEPTH``. Splits affect only speed."""
    n_counties = max(points.count(), 1)
    depth = min(_MAX_DEPTH, max(0, math.ceil(math.log2(n_counties / cell_size))))
    sample = points.sample(min(1.0, _SAMPLE_PER_CELL * 2**depth / n_counties), seed=0)
    return _build_median_splits(sample.toArrow(), depth)


def _search_own_cell(points: DataFrame, splits: KdTreeSplits, k: int) -> DataFrame:
    """Add each county's ``cell``, in-cell ``peers`` (including itself) and radius (``reach``)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cell = _find_cells_in_radius(batch, np.zeros(len(batch)), splits)
            yield batch.append_column("cell", pa.array(cell))

    def search_cell(counties: pa.Table) -> pa.Table:
        counties = counties.sort_by("unit_id")
        return counties.append_column(
            "peers", _find_nearest_neighbors(counties, counties, k + 1)
        )

    assigned_schema = f"{points.schema.toDDL()}, cell bigint"
    radius = F.when(F.size("peers") > k, F.array_max("peers.distance")).otherwise(
        math.inf
    )
    return (
        points.mapInArrow(assign_cells, assigned_schema)
        .groupBy("cell")
        .applyInArrow(search_cell, f"{assigned_schema}, {_PEERS_SCHEMA}")
        .withColumn("reach", radius)
    )


def _search_neighboring_cells(
    own_cell_peers: DataFrame, splits: KdTreeSplits, k: int
) -> DataFrame:
    """Find each county's ``peers`` in all other cells within its search radius (``reach``)."""

    def replicate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = _find_cells_in_radius(batch, batch["reach"].to_numpy(), splits)
            is_other_cell = cell != batch["cell"].to_numpy()[row]
            queries = batch.drop_columns("cell").take(row[is_other_cell])
            yield queries.append_column("cell", pa.array(cell[is_other_cell]))

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        peers = _find_nearest_neighbors(queries, candidates.sort_by("unit_id"), k)
        return queries.select(["unit_id", "reach"]).append_column("peers", peers)

    counties = own_cell_peers.select("unit_id", "shares", "tie", "reach", "cell")
    return (
        counties.mapInArrow(replicate_queries, counties.schema)
        .groupBy("cell")
        .cogroup(counties.groupBy("cell"))
        .applyInArrow(search_cell, f"unit_id string, reach double, {_PEERS_SCHEMA}")
    )


def nearest_counties(
    mixes: DataFrame, k: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each county's ``k`` nearest neighbors by ``shares``, ranked by distance."""
    tiebreaker = (F.xxhash64("unit_id") / 2.0**64 + 0.5).alias("tie")
    points = materialize(mixes.select("unit_id", "shares", tiebreaker))
    splits = _fit_kd_tree(points, cell_size)
    own_cell_peers = materialize(_search_own_cell(points, splits, k))
    other_cell_peers = _search_neighboring_cells(own_cell_peers, splits, k)
    rank = F.row_number().over(
        Window.partitionBy("unit_id").orderBy("distance", "peer_id")
    )
    return (
        other_cell_peers.unionByName(own_cell_peers.select(*other_cell_peers.columns))
        .select("unit_id", "reach", F.inline("peers"))
        .where(
            (F.col("peer_id") != F.col("unit_id"))
            & (F.col("distance") <= F.col("reach"))
        )
        .select("unit_id", rank.alias("rank_no"), "peer_id", "distance")
        .where(F.col("rank_no") <= k)
    )
