"""Distributed connected-component labeling for grid regions of any size and shape.

Nearby links are resolved within a task. Pieces that span several tasks remain unresolved and form
a much smaller graph, which is resolved recursively over larger blocks of the grid. The number of
passes is therefore logarithmic in a region's extent.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.session import materialize

BLOCK_GROWTH = 64
MAX_LINKS_IN_MEMORY = 2_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, given links ``left[i]``-``right[i]``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _local_roots(links: DataFrame) -> DataFrame:
    """Find the local ``root`` of each ``node`` within size-limited chunks of links."""
    max_links = MAX_LINKS_IN_MEMORY

    def resolve_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
        nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *np.split(inverse_idx, 2))]
        locations = table.select(["grid", "x", "y"]).take(first_idx % len(table))
        return (
            locations.append_column("node", [nodes])
            .append_column("root", [roots])
            .to_batches()
        )

    def resolve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_links = [], 0
        for batch in batches:
            chunk.append(batch)
            n_links += len(batch)
            if n_links >= max_links:
                yield from resolve_chunk(chunk)
                chunk, n_links = [], 0
        if chunk:
            yield from resolve_chunk(chunk)

    return links.mapInArrow(
        resolve_chunks, "grid bigint, x bigint, y bigint, node bigint, root bigint"
    )


def _roots(links: DataFrame, block_size: int) -> DataFrame:
    """Find the minimum ``root`` connected to each ``node``, partitioning links by grid block."""
    block_keys = ["grid", "x", "y"]
    block_coords = {
        axis: F.call_function("div", F.col(axis), F.lit(block_size)) for axis in "xy"
    }
    blocks = (
        links.withColumns(block_coords)
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys)
    )
    local_roots = materialize(_local_roots(blocks))
    min_roots = local_roots.groupBy("node").agg(
        F.min("root").alias("root"), F.max("root").alias("highest")
    )
    conflicts = min_roots.where(F.col("root") != F.col("highest"))
    if conflicts.isEmpty():
        return min_roots.drop("highest")
    links_between_roots = (
        local_roots.withColumnRenamed("root", "other")
        .join(conflicts, "node")
        .where(F.col("other") != F.col("root"))
        .select(*block_keys, F.col("other").alias("node"), "root")
        .dropDuplicates(["node", "root"])
    )
    merged_roots = _roots(links_between_roots, BLOCK_GROWTH).toDF("root", "merged")
    return min_roots.join(merged_roots, "root", "left").select(
        "node", F.coalesce("merged", "root").alias("root")
    )


def cell_edge_keys(x: Column, y: Column) -> Column:
    """Return a cell's four edge keys. Coordinates are doubled so adjacent cells share a key."""
    x, y = 2 * x.cast("bigint"), 2 * y.cast("bigint")
    return F.array(
        *[
            make_struct(x=x + dx, y=y + dy)
            for dx, dy in ((-1, 0), (1, 0), (0, -1), (0, 1))
        ]
    )


def with_components(
    pieces: DataFrame, grid_keys: Sequence[str], piece_size: int = 1
) -> DataFrame:
    """Assign the same ``component`` ID to pieces connected by shared edge keys in ``seams``.

    Pieces connect only if they match on ``grid_keys``. Each piece must be at most ``piece_size``
    cells wide, and at most two pieces may share an edge key.
    """
    # The IDs depend on row order, so materialize them before they are referenced.
    pieces = materialize(pieces.withColumn("node", F.monotonically_increasing_id()))
    links = (
        pieces.select(*grid_keys, "node", F.inline("seams"))
        .groupBy(*grid_keys, "x", "y")
        .agg(F.max("node").alias("node"), F.min("node").alias("root"))
        .where(F.col("node") != F.col("root"))
        .select(F.xxhash64(*grid_keys).alias("grid"), "x", "y", "node", "root")
    )
    return (
        pieces.join(_roots(links, 2 * piece_size * BLOCK_GROWTH), "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("node", "root", "seams")
    )
