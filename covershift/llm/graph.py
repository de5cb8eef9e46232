"""Connected components for graphs of any size and topology."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import mix64
from covershift.llm.frames import Stage
from covershift.operators.components import find_component_roots
from covershift.operators.skew import salted_join

BLOCK_LINKS = 2**18


def components(edges: DataFrame, stage: Stage, depth: int = 0) -> DataFrame:
    """Assign a ``component`` to every node in the staged ``edges`` (``node``, ``other``).

    Edges are hash partitioned evenly into blocks, regardless of node degree, and each block picks
    a root for each of its local components. The roots that different blocks assign to the same
    node form a smaller graph, which is solved recursively. Each level picks roots in a new
    pseudorandom order, so no node numbering can slow convergence.
    """

    def find_local_components(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [block["node"].to_numpy(), block["other"].to_numpy()]
        )
        priority = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(depth))
        _, first_indices, rank = np.unique(
            priority, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[find_component_roots(len(nodes), *np.split(rank, 2))]
        return pa.table({"node": nodes, "component": roots})

    n_blocks = edges.count() // BLOCK_LINKS + 1
    block_id = F.pmod(F.xxhash64("node", "other"), F.lit(n_blocks)).alias("block")
    blocks = edges.select("node", "other", block_id).groupBy("block")
    local = stage(
        blocks.applyInArrow(find_local_components, "node bigint, component bigint")
    )
    if n_blocks == 1:
        return local
    min_roots = local.groupBy("node").agg(F.min("component").alias("other"))
    root_edges = local.join(min_roots, "node").select(
        F.col("component").alias("node"), "other"
    )
    root_edges = stage(root_edges.where(F.col("node") != F.col("other")).distinct())
    root_components = components(root_edges, stage, depth + 1).withColumnRenamed(
        "node", "other"
    )
    joined = salted_join(min_roots, root_components, ["other"], ["node"], "left")
    return stage(
        joined.select("node", F.coalesce("component", "other").alias("component"))
    )
