"""Tests for collision-counting nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from covershift.llm import queries
from covershift.llm.neighbours import (
    HALF_WINDOW,
    Cursors,
    NeighbourIndex,
    Projections,
    build_index,
    index_shard,
    find_nearest_neighbours,
    search_shard,
)
from tests.builders import collect_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, rows: list[tuple], every: int) -> float:
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbours."""
    ids, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results, hits = collect_tuples(results), []
    for query_id, query_vector in zip(
        ids[ids % every == 0], unit_vectors[ids % every == 0]
    ):
        cosines = {
            n: cosine
            for n, cosine in zip(ids, unit_vectors @ query_vector)
            if n != query_id
        }
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx([cosines[n] for n in neighbour_ids], abs=1e-14)
        hits += [score >= sorted(cosines.values())[-5] - 1e-14 for score in scores]
    return np.mean(hits)


def test_recall_across_multiple_shards_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(3000, 48)).tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    query_vectors = vectors.where("vec_id % 30 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors, query_vectors, shard_rows=999, block_rows=60
    )
    assert compute_recall(neighbours_df, rows, every=30) >= 0.95


def test_few_vectors_reach_collision_threshold():
    unit_vectors = np.random.default_rng(1).normal(size=(5000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    projections = Projections(250)
    cursors = Cursors(
        *projections.sort(unit_vectors),
        projections.of(unit_vectors[:1]),
        projections.threshold
    )
    [candidates] = cursors.widen(np.arange(1), np.array([1.0]))
    assert 0 in candidates and len(candidates) < 100


def test_expanding_windows_visit_each_entry_once_and_count_collisions():
    unit_vectors = np.random.default_rng(2).normal(size=(2000, 8))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    projections, candidates = Projections(), set()
    projected = projections.of(unit_vectors)
    cursors = Cursors(
        *projections.sort(unit_vectors), projected[:1], projections.threshold
    )
    for radius in (0.1, 0.5, 0.9):
        [new_candidates] = cursors.widen(np.arange(1), np.array([radius]))
        in_window = np.abs(projected - projected[0]) <= HALF_WINDOW * radius
        assert (
            candidates.isdisjoint(new_candidates)
            and cursors.n_visited == in_window.sum()
        )
        candidates.update(new_candidates)
        assert candidates == set(
            np.flatnonzero(in_window.sum(axis=1) >= projections.threshold)
        )


def make_clustered_vectors(n_rows: int, n_clusters: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_clusters, 32))[rng.integers(n_clusters, size=n_rows)]
    return list(enumerate((centres + 0.01 * rng.normal(size=centres.shape)).tolist()))


def test_search_scans_few_entries_for_tight_clusters():
    table = pa.table(
        [*zip(*make_clustered_vectors(8000, 400))], ["vec_id", "embedding"]
    )
    query_block = table[:100].append_column("radius", pa.array([math.inf] * 100))
    results, n_visited = search_shard(
        index_shard(table, Projections()), query_block, 5, Projections()
    )
    assert (
        len(results) == 500
        and n_visited < 0.02 * 100 * len(table) * Projections().count
    )


def test_persisted_index_routes_queries_only_to_nearby_shards(
    spark, tmp_path, monkeypatch
):
    rows = make_clustered_vectors(4000, 100)
    original_search = NeighbourIndex._searched
    routed_counts = []
    vectors = spark.createDataFrame(rows, SCHEMA)
    build_index(vectors, str(tmp_path), shard_rows=100)

    def search_spy(index, routed, *args):
        routed_counts.append(routed.count())
        return original_search(index, routed, *args)

    monkeypatch.setattr(NeighbourIndex, "_searched", search_spy)
    monkeypatch.setattr("covershift.llm.frames.MAX_BROADCAST_BYTES", 0)
    neighbours_df = NeighbourIndex(spark, str(tmp_path)).search(
        vectors.where("vec_id % 40 = 0")
    )
    assert compute_recall(neighbours_df, rows, every=40) >= 0.95
    assert sum(routed_counts) < 0.1 * 100 * 40


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [
        (13, [1e300, 0.0]),
        (12, [1e-300, 0.0]),
        (11, [-2.0, 0.0]),
        (14, [1.0, 0.0, 0.0]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id <= 10 OR vec_id = 14")
    )
    assert collect_tuples(neighbours_df) == [
        (10, 1, 12, 1.0),
        (10, 2, 13, 1.0),
        (10, 3, 11, -1.0),
    ]


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors = spark.createDataFrame(
        [(n, [1.0, float(n % 3 and n)]) for n in range(600)], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 6"), shard_rows=100
    )
    assert collect_tuples(neighbours_df, "rank", "vec_id") == list(
        enumerate([0, 3, 9, 12, 15], start=1)
    )


def test_recall_on_sample_embeddings(spark, medium_dir, sample_result):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    assert (
        compute_recall(sample_result(queries.embedding_neighbours), rows, every=50)
        >= 0.9
    )
