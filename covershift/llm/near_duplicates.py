"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Texts with identical shingles collapse into one node. Nodes whose sketches match in a band share a
bucket, and any two nodes in a bucket that meet the similarity threshold end up in the same cluster.
Three steps avoid enumerating all pairs in a bucket:

1. In a large bucket, a node's unique shingles give an upper bound on its similarity to any other
   node. This prunes the many documents that only share a passage.
2. Buckets are grouped by their most central node, the pivot. Each pivot group is split into slices
   of bounded size and compared with its pivot, which links near copies with one comparison each.
3. Only nodes still outside the pivot's cluster are compared further: first within their own slice,
   then against the other slices tile by tile. No bucket is capped, and only edges that merge
   clusters are emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    to_list_array,
    mix64,
    runs,
    slice_batches,
    rebatch_by_group,
)
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    Stage,
    key_columns,
    pack_rows_with_key,
    get_shuffle_partitions,
    staging,
    sanitize_text,
    with_group_aggregates,
)
from covershift.llm.graph import components
from covershift.llm.probminhash import (
    ShingleComparator,
    compute_signatures,
    build_weighted_shingles,
)
from covershift.operators.skew import salted_join
from covershift.session import materialize

LARGE_BUCKET_THRESHOLD = 8
TILE_BYTES = 2**20
TILE_ROWS = 256

_EPSILON = 1e-9
# Node roles within a tile. Pivots and seekers probe for matches; bystanders are only match targets.
_PIVOT, _SEEKER, _BYSTANDER = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the LSH banding parameters used to generate candidates.

    A pair shares no bucket with probability ``(1 - similarity ** band_size) ** n_bands``. With the
    defaults, this false negative rate is 5e-5 at the threshold and 2e-10 at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5

    def allows(self, odds: Column, other_odds: Column) -> Column:
        """Return whether the upper bound on two nodes' similarity meets the threshold.

        A node's odds are the ratio of its unique to its shared shingle weight. Merging shingles
        never lowers similarity, so merging all shared ones gives the upper bound
        ``1 / (1 + odds + other_odds)``.
        """
        return odds + other_odds <= 1 / self.threshold - 1 + _EPSILON


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with a ``digest`` of its weighted shingles and its LSH ``buckets``."""
    n_bands = config.n_bands
    n_hashes = config.n_bands * config.band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, per_row=8 * n_hashes):
            shingles = build_weighted_shingles(batch["text"], config.shingle_words)
            registers = mix64(
                compute_signatures(shingles, n_hashes)
                + np.arange(n_hashes, dtype=np.uint64) * GOLDEN_GAMMA
            )
            buckets = registers.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
            digests = [
                xxhash.xxh3_128_digest(b"".join(shingles.of(i)))
                for i in range(len(batch))
            ]
            yield (
                batch.select([*DOC_KEY_COLUMNS, "doc_id"])
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column(
                    "buckets",
                    to_list_array(buckets, np.arange(len(batch) + 1) * n_bands),
                )
            )

    schema = "doc_key bigint, text_key bigint, doc_id bigint, digest binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_unique_shingle_odds(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the ratio of unique to shared shingle weight for each ``node``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, weights, offsets = build_weighted_shingles(
                batch["text"], config.shingle_words
            )
            shingle_counts = np.diff(offsets)
            yield pa.record_batch(
                {
                    "shingle": hashes.view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), shingle_counts),
                    "weight": weights,
                    "total": np.repeat(
                        np.add.reduceat(weights, offsets[:-1]), shingle_counts
                    ),
                }
            )

    odds = F.try_divide(F.sum("weight"), F.max("total") - F.sum("weight"))
    return (
        texts.mapInArrow(
            explode_shingles, "shingle bigint, node bigint, weight bigint, total bigint"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            *[F.max(c).alias(c) for c in ("node", "weight", "total")],
        )
        .where(F.col("n") == 1)
        .groupBy("node")
        .agg(F.coalesce(odds, F.lit(float("inf"))).alias("odds"))
    )


def _find_spanning_pairs(
    comparator: ShingleComparator,
    roles: np.ndarray,
    labels: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of pairs connecting each pivot or seeker to its matches in a tile."""
    for row in np.flatnonzero(roles != _BYSTANDER).tolist():
        if row and roles[0] == _PIVOT and labels[row] == labels[0]:
            continue
        is_candidate = (comparator.bounds(row) >= threshold) & (labels != labels[row])
        for other in np.flatnonzero(is_candidate).tolist():
            if (
                labels[other] != labels[row]
                and comparator.similarity(row, other) >= threshold
            ):
                labels[labels == labels[other]] = labels[row]
                yield row, other


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare nodes in their ``tiles`` by ``role`` and return verified ``(node, other)`` edges."""
    tile_keys = ["pivot", "tile"]
    threshold = config.threshold - _EPSILON

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(slice_batches(batches), tile_keys):
            shingles = build_weighted_shingles(batch["text"], config.shingle_words)
            pivots, tiles, roles, labels = (
                np.array(column) for column in batch.columns[:4]
            )
            edges = []
            for start, count in zip(*runs(changes(pivots, tiles))):
                comparator = ShingleComparator(shingles, start, count)
                tile_rows = slice(start, start + count)
                pairs = _find_spanning_pairs(
                    comparator, roles[tile_rows], labels[tile_rows], threshold
                )
                edges += [(start + left, start + right) for left, right in pairs]
            if edges:
                endpoints = [batch["node"].take(rows) for rows in np.transpose(edges)]
                yield pa.record_batch(endpoints, ["node", "other"])

    return (
        assignments.join(texts, "node")
        .select(
            "pivot",
            F.explode("tiles").alias("tile"),
            "role",
            "component",
            "node",
            "text",
        )
        .repartition(get_shuffle_partitions(assignments), *tile_keys)
        .sortWithinPartitions(*tile_keys, "role", "node")
        .mapInArrow(verify_batches, "node bigint, other bigint")
    )


def _count_slices(condition: Column) -> Column:
    """Return an aggregate counting the slices needed for matching rows, by bytes or row count."""
    effective_bytes = F.greatest(F.col("n_bytes"), F.lit(TILE_BYTES // TILE_ROWS))
    return F.floor(F.sum(F.when(condition, effective_bytes)) / TILE_BYTES) + 1


def _assign_slice(n_slices_column: str) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), n_slices_column)


def _plan_within_slice_comparisons(pivot_groups: DataFrame) -> DataFrame:
    """Assign roles and tiles to compare each node with its pivot and the nodes in its slice."""
    aggregates = [
        _count_slices(F.lit(True)).alias("n_slices"),
        F.count("*").alias("size"),
    ]
    is_pivot = F.col("node") == F.col("pivot")
    all_slices = F.sequence(F.lit(0), F.col("n_slices") - 1)
    return with_group_aggregates(
        pivot_groups, "pivot", ["node"], aggregates, F.col("size") > 1
    ).withColumns(
        {
            "role": F.when(is_pivot, _PIVOT).otherwise(_SEEKER),
            "tiles": F.when(is_pivot, all_slices).otherwise(
                F.array(_assign_slice("n_slices"))
            ),
            "component": F.col("node"),
        }
    )


def _find_unresolved_nodes(
    pivot_groups: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Return the nodes of pivot groups that span multiple slices and multiple components."""
    component = F.col("component")
    is_pivot = F.col("node") == F.col("pivot")
    labeled_nodes = pivot_groups.join(known_components, "node", "left")
    labeled_nodes = labeled_nodes.withColumn("component", F.coalesce(component, "node"))
    aggregates = [
        F.max(F.when(is_pivot, component)).alias("main"),
        (F.min(component) != F.max(component)).alias("divided"),
        _count_slices(F.lit(True)).alias("n_slices"),
    ]
    is_unresolved = F.col("divided") & (F.col("n_slices") > 1)
    return with_group_aggregates(
        labeled_nodes, "pivot", ["node"], aggregates, is_unresolved
    )


def _plan_cross_slice_comparisons(unresolved_nodes: DataFrame) -> DataFrame:
    """Assign tiles that pair each block of nodes outside the pivot's cluster with every slice."""
    is_outside = F.col("component") != F.col("main")
    n_slices = F.col("n_slices")
    row_start = _assign_slice("n_blocks") * n_slices
    column_index = _assign_slice("n_slices")
    row_tiles = F.when(is_outside, F.sequence(row_start, row_start + n_slices - 1))
    column_tiles = F.sequence(column_index, F.col("n_blocks") * n_slices - 1, n_slices)
    assignments = F.explode(
        F.create_map(F.lit(_SEEKER), row_tiles, F.lit(_BYSTANDER), column_tiles)
    )
    n_blocks = _count_slices(is_outside).alias("n_blocks")
    with_block_counts = with_group_aggregates(
        unresolved_nodes, "pivot", ["node"], [n_blocks], F.lit(True)
    )
    return with_block_counts.select("*", assignments.alias("role", "tiles")).where(
        F.col("tiles").isNotNull()
    )


def _find_duplicate_components(
    nodes: DataFrame, docs: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_size = F.count("*").alias("size")
    members = stage(
        with_group_aggregates(
            node_buckets, "bucket", ["node"], [bucket_size], F.col("size") > 1
        )
    )
    candidates = members.groupBy("node").agg(
        (F.max("size") > LARGE_BUCKET_THRESHOLD).alias("crowded")
    )
    texts = docs.join(
        candidates.join(nodes, "node").select(*DOC_KEY_COLUMNS, "node", "crowded"),
        DOC_KEY_COLUMNS,
    )
    texts = stage(
        texts.dropDuplicates(DOC_KEY_COLUMNS).select("node", "crowded", "text")
    )

    # Unique shingles are computed among nodes in large buckets, so the bound only holds there.
    odds = F.coalesce(
        F.when(F.col("size") > LARGE_BUCKET_THRESHOLD, F.col("odds")), F.lit(0.0)
    )
    sizes = texts.select("node", F.octet_length("text").alias("n_bytes"))
    node_stats = stage(
        sizes.join(
            _compute_unique_shingle_odds(texts.where("crowded"), config), "node", "left"
        )
    )
    members = members.join(node_stats, "node").select(
        "bucket", "node", "n_bytes", odds.alias("odds")
    )
    pivot = F.min(F.struct("odds", "node")).alias("centre")
    may_have_matches = config.allows(F.col("centre.odds"), F.col("centre.odds"))
    # Each node belongs to at most n_bands pivot groups, so no node becomes a hot key.
    pivot_groups = stage(
        with_group_aggregates(members, "bucket", ["node"], [pivot], may_have_matches)
        .where(config.allows(F.col("odds"), F.col("centre.odds")))
        .select(F.col("centre.node").alias("pivot"), "node", "n_bytes")
        .distinct()
    )

    known_components = components(
        stage(
            _verify_candidates(
                _plan_within_slice_comparisons(pivot_groups), texts, config
            )
        ),
        stage,
    )
    unresolved_nodes = stage(_find_unresolved_nodes(pivot_groups, known_components))
    if unresolved_nodes.isEmpty():
        return known_components
    edges = stage(
        _verify_candidates(
            _plan_cross_slice_comparisons(unresolved_nodes), texts, config
        )
    )
    return components(edges.union(known_components.toDF("node", "other")), stage)


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every input row to a near-duplicate cluster.

    Returns ``DOC_KEY_COLUMNS``, ``doc_id``, ``class_id``, ``class_size`` and ``is_first``. A
    cluster is a connected component of the near-duplicate graph. Its ``class_id`` is its smallest
    ``doc_id``, and ``is_first`` flags that document.

    Matching ignores case and whitespace type. A text shorter than one shingle only matches texts
    with the same words, and all null, empty and blank texts form one cluster. Null ids sort last,
    different texts with the same id are evaluated separately, and duplicate rows each get the same
    result. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(
        *key_columns(), F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    with staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(texts, config))
        nodes = stage(
            sketches.groupBy("digest")
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id", "buckets")).alias("first"),
                F.count("*").alias("n"),
            )
            .select(
                "digest", "first.*", "n", F.monotonically_increasing_id().alias("node")
            )
        )
        labeled_nodes = nodes.join(
            _find_duplicate_components(nodes, texts, config, stage), "node", "left"
        ).select(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "digest",
            "n",
            F.coalesce("component", "node").alias("component"),
        )
        aggregates = [
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.sum("n").alias("class_size"),
        ]
        clusters = with_group_aggregates(
            labeled_nodes, "component", ["digest"], aggregates, F.col("class_size") > 1
        )
        clusters = clusters.select("digest", "first", "class_size")
        canonical_doc = F.coalesce("first", F.struct(*DOC_KEY_COLUMNS, "doc_id"))
        return materialize(
            salted_join(
                sketches.drop("buckets"), clusters, ["digest"], DOC_KEY_COLUMNS, "left"
            ).select(
                *DOC_KEY_COLUMNS,
                "doc_id",
                canonical_doc["doc_id"].alias("class_id"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                (canonical_doc == F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias(
                    "is_first"
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest ``doc_id``, preserving all columns."""
    canonical_keys = (
        near_duplicate_classes(docs, config).where("is_first").select(*DOC_KEY_COLUMNS)
    )
    return (
        pack_rows_with_key(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(canonical_keys.distinct(), DOC_KEY_COLUMNS)
        .select("row.*")
    )
