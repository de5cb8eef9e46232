"""Build a trie of conversation turns to measure potential prefix cache savings.

The trie is built by van Emde Boas recursion. All sequences are split at half the height, and the
prefix above each split is identified by a hash. The upper halves form the upper trie, the lower
halves form a forest rooted at those hashes, and one recursion over a single table builds both. The
totals of each lower tree are then propagated to the path leading to its root. A trie of height h
therefore takes log h steps down and as many up. Identical halves are merged at every step, so a
prefix shared by a third of all conversations is a single row after its first split.

A prefix hash has 128 bits. It is the XOR of the hashes of the prefix's turns, each hashed with its
depth, so it is independent of the split points.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.llm.batches import slice_batches
from covershift.llm.frames import Stage, staging, sanitize_text
from covershift.operators.skew import balanced_join, salted_join, with_row_number
from covershift.session import materialize

# Must be a power of two. Longer conversations span several rows, so none has to fit in one task.
ROW_TURNS = 1024

_HASH_FIELDS = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_ID_BLOCK_BITS = 14
_DIGESTS_PER_BATCH = 8192


@dataclass(frozen=True)
class Trie:
    """Trie ``nodes`` keyed by prefix hash ``node``, and each conversation's last node in ``ends``.

    Each node has its ``parent``, ``depth``, conversation count ``n_convs``, minimum ``conv_id``
    (its own and its parent's), and ``n_children``. Two totals cover its subtree, including the node
    itself: ``n_leaves`` counts the leaves, and ``saved_tokens`` sums the size of each node's last
    turn multiplied by ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256``, a digest of the sorted conversation ids ending at each ``node``.

        The ids are ascending, decimal and comma-separated. Blocks of ids are serialized in
        parallel, then streamed through SHA-256, which must be computed sequentially.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            rows = (
                row
                for batch in slice_batches(batches, "ids")
                for row in batch.to_pylist()
            )
            for node, blocks in groupby(rows, lambda row: row["node"]):
                digest = hashlib.sha256()
                for index, block in enumerate(blocks):
                    digest.update(f"{',' if index else ''}{block['ids']}".encode())
                yield {**node, "ends_sha256": digest.hexdigest()}

        def digest_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = iter_digests(batches)
            while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)

        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        return (
            self.ends.groupBy(
                "node", F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
            )
            .agg(ids.alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "block")
            .mapInArrow(digest_batches, "high bigint, low bigint, ends_sha256 string")
            .select(F.struct(*_HASH_FIELDS).alias("node"), "ends_sha256")
        )


def order_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, digest ``symbol`` and code point ``size``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null
    ``turn`` sorts first, and ties are broken by role, then text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, texts are hashed without truncation, and rows
    with a null ``conv_id`` are dropped. Text is included in the sort only for tied turns.
    """
    turn_keys = ["conv_id", "turn"]
    turns = conversations.select(
        F.col("conv_id").cast("bigint"),
        F.struct("turn").alias("turn"),
        *[sanitize_text(name).alias(name) for name in ("role", "text")],
    ).where(F.col("conv_id").isNotNull())
    duplicate_keys = materialize(
        turns.groupBy(*turn_keys).count().where(F.col("count") > 1)
    )
    serialized = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    hashed_turns = balanced_join(
        turns, duplicate_keys, turn_keys, ["role", "text"], "left"
    ).select(
        *turn_keys,
        F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias("tie_break"),
        F.substring(F.unhex(F.sha2(serialized, 256)), 1, 16).alias("symbol"),
        F.length("text").alias("size"),
    )
    numbered_turns = with_row_number(
        materialize(hashed_turns), "depth", ["turn", "tie_break"], ["conv_id"]
    )
    return numbered_turns.select("conv_id", "depth", "symbol", "size")


def _empty_prefix_hash() -> Column:
    return make_struct(**dict.fromkeys(_HASH_FIELDS, F.lit(0).cast("bigint")))


def _extend_prefix_hash(name: Column, step: Column) -> Column:
    return make_struct(
        **{field: name[field].bitwiseXOR(step[field]) for field in _HASH_FIELDS}
    )


def _combine_step_hashes(column: str, window: Window | None = None) -> Column:
    """XOR-aggregate the step hashes in ``column`` into a single equivalent step."""
    aggregates = {field: F.bit_xor(f"{column}.{field}") for field in _HASH_FIELDS}
    return make_struct(
        **{
            field: agg.over(window) if window else agg
            for field, agg in aggregates.items()
        }
    )


def _build_segments(turns: DataFrame, stage: Stage) -> DataFrame:
    """Build segments of ``length`` ``steps`` from prefix ``root`` at depth ``start`` to ``tip``."""
    hashes = {
        field: F.xxhash64(F.lit(field), "depth", "symbol") for field in _HASH_FIELDS
    }
    start = F.col("depth") - 1 - (F.col("depth") - 1) % ROW_TURNS
    segments = stage(
        turns.withColumn("step", make_struct(**hashes, size=F.col("size")))
        .groupBy("conv_id", start.alias("start"))
        .agg(
            F.count("*").cast("int").alias("length"),
            F.sort_array(F.collect_list(F.struct("depth", "step")))["step"].alias(
                "steps"
            ),
            _combine_step_hashes("step").alias("stride"),
        )
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("start")
    tips = segments.select(
        "conv_id",
        "start",
        _combine_step_hashes("stride", cumulative_window).alias("tip"),
    )
    root = _extend_prefix_hash(F.col("tip"), F.col("stride"))
    hashed_segments = segments.join(tips, ["conv_id", "start"]).withColumn("root", root)
    return stage(
        hashed_segments.drop("stride").withColumn("n_convs", F.lit(1).cast("bigint"))
    )


def _merge_duplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("start", "length", "root", "tip", "steps").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )


def _split_segments(segments: DataFrame, half_height: int) -> DataFrame:
    """Split ``segments`` into upper and lower halves, linked by the prefix hash at the split."""
    start, root, cut, tip = map(F.col, ("start", "root", "cut", "tip"))
    upper = make_struct(
        start=start, root=root, tip=cut, steps=F.slice("steps", 1, half_height)
    )
    lower = make_struct(
        start=start + half_height,
        root=cut,
        tip=tip,
        steps=F.slice("steps", half_height + 1, half_height),
    )
    hashed_segments = segments.withColumn(
        "cut", F.aggregate(F.slice("steps", 1, half_height), root, _extend_prefix_hash)
    )
    halves = hashed_segments.select(
        "conv_id", "n_convs", F.inline(F.array(upper, lower))
    )
    return _merge_duplicate_segments(halves.withColumn("length", F.size("steps")))


def _explode_upper_starts(depth: Column, half_height: int) -> Column:
    """Explode into one ``start`` per segment of the upper half that ends at ``depth``."""
    return F.explode(
        F.sequence(depth - half_height, depth - 1, F.lit(ROW_TURNS))
    ).alias("start")


def _resolve_boundary_cuts(segments: DataFrame, half_height: int) -> DataFrame:
    """Return the upper halves with their ``cut`` prefix hash, for splits on a segment boundary."""
    lower_segments = segments.where(F.col("start") % (2 * half_height) == half_height)
    cuts = lower_segments.select(
        "conv_id",
        F.col("root").alias("cut"),
        _explode_upper_starts(F.col("start"), half_height),
    )
    upper_segments = segments.join(cuts, ["conv_id", "start"])
    return upper_segments.select("cut", "start", "root", "steps").distinct()


def _sum_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )


def _propagate_subtree_totals(
    upper_segments: DataFrame, totals: DataFrame, half_height: int
) -> DataFrame:
    """Return the totals that the lower subtrees contribute to each ancestor in the upper tries."""
    subtree_roots = totals.where(
        (F.col("depth") - 1) % (2 * half_height) == half_height
    )
    subtree_totals = _sum_totals(subtree_roots, F.col("parent").alias("cut"), "depth")
    subtree_totals = subtree_totals.select(
        "cut", _explode_upper_starts(F.col("depth") - 1, half_height), *_TOTAL_COLUMNS
    )
    path_window = Window.partitionBy("cut", "start").orderBy("index")
    paths = (
        upper_segments.join(subtree_totals, ["cut", "start"])
        .select(
            "cut",
            "start",
            "root",
            *_TOTAL_COLUMNS,
            F.posexplode("steps").alias("index", "step"),
        )
        .withColumn("stride", _combine_step_hashes("step", path_window))
        .withColumn("node", _extend_prefix_hash(F.col("root"), F.col("stride")))
    )
    parent = _extend_prefix_hash(F.col("node"), F.col("step")).alias("parent")
    return _sum_totals(
        paths, "node", parent, (F.col("start") + F.col("index") + 1).alias("depth")
    )


def _nodes(single_steps: DataFrame, root: DataFrame) -> DataFrame:
    """Convert single-step segments to nodes, with totals that exclude descendants."""
    nodes = (
        _merge_duplicate_segments(single_steps)
        .withColumnsRenamed({"tip": "node", "root": "parent"})
        .withColumns({"depth": F.col("start") + 1, "size": F.col("steps")[0]["size"]})
        .drop("start", "length", "steps")
    )
    child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
    node_metrics = {
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.isnull("n_children").cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
    }
    all_nodes = nodes.unionByName(root, allowMissingColumns=True)
    return (
        all_nodes.join(child_counts, "node", "left")
        .withColumns(node_metrics)
        .drop("size")
    )


def _build_forest(
    segments: DataFrame, height: int, root: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of a forest of ``height`` and partial sums of their totals within it."""
    if height == 1:
        nodes = stage(_nodes(segments, root))
        return nodes, nodes.select("node", "parent", "depth", *_TOTAL_COLUMNS)
    half_height = height // 2
    if half_height >= ROW_TURNS:
        upper_segments = _resolve_boundary_cuts(segments, half_height)
    else:
        needs_split = F.col("length") > half_height
        halves = stage(_split_segments(segments.where(needs_split), half_height))
        upper_segments = halves.where(F.col("start") % height == 0).withColumnRenamed(
            "tip", "cut"
        )
        segments = segments.where(~needs_split).unionByName(halves)
    nodes, totals = _build_forest(segments, half_height, root, stage)
    return nodes, totals.unionByName(
        stage(_propagate_subtree_totals(upper_segments, totals, half_height))
    )


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """Build a trie from ``order_turns`` output, with a node per prefix, including the empty one.

    ``conv_ids`` lists, by ``conv_id``, conversations to include even if they have no turns; those
    end at the root. With no conversations, the trie has no nodes, not even a root.
    """
    with staging(turns.sparkSession) as stage:
        segments = _build_segments(
            turns.withColumn("depth", F.col("depth").cast("bigint")), stage
        )
        segment_ends = segments.select(
            "conv_id", "tip", (F.col("start") + F.col("length")).alias("depth")
        )
        if conv_ids is not None:
            segment_ends = segment_ends.union(
                conv_ids.select("conv_id", _empty_prefix_hash(), F.lit(0)).dropna()
            )
        last_node = F.max(F.struct("depth", F.col("tip").alias("node"))).alias("last")
        ends = materialize(
            segment_ends.groupBy("conv_id").agg(last_node).select("conv_id", "last.*")
        )
        root = (
            ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
            .where(F.col("n_convs") > 0)
            .withColumns(
                {"node": _empty_prefix_hash(), "depth": F.lit(0), "size": F.lit(0)}
            )
        )
        max_depth = ends.agg(F.max("depth")).first()[0] or 1
        nodes, totals = _build_forest(
            segments, 2 ** (max_depth - 1).bit_length(), root, stage
        )
        root_totals = totals.where(F.col("depth") == 1).withColumn(
            "node", F.col("parent")
        )
        parents = nodes.where(F.col("n_children") > 0).select(
            F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
        )
        nodes_with_parents = salted_join(
            nodes.drop(*_TOTAL_COLUMNS), parents, ["parent"], ["node"], "left"
        )
        return Trie(
            materialize(
                nodes_with_parents.join(
                    _sum_totals(totals.union(root_totals), "node"), "node"
                )
            ),
            ends,
        )
