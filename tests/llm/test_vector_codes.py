"""Tests for sliced nearest-centroid search and codebook training against a brute-force reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from covershift.llm import queries
from covershift.llm.vector_codes import SlicedCodebook, encode_vectors, train_codebooks
from tests.builders import collect_tuples
from tests.llm.corpus import get_executed_plan, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_codes(rows: list[tuple]) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    ids, vectors, labels = zip(
        *sorted(valid_rows, key=lambda row: (row[0] is None, row[0], row[1]))
    )
    padded_dim = 8 * math.ceil(max(map(len, vectors)) / 8)
    padded_vectors = np.array(
        [vector + [0] * (padded_dim - len(vector)) for vector in vectors]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(padded_vectors, 8, axis=1):
        centroids = points[:16].copy()
        for _ in range(6):
            nearest, _ = reference_nearest(points, centroids)
            for index in set(nearest):
                centroids[index] = points[nearest == index].sum(axis=0) // sum(
                    nearest == index
                )
        nearest, error = reference_nearest(points, centroids)
        codebooks, codes, errors = (
            [*codebooks, *centroids.ravel()],
            [*codes, nearest],
            errors + error,
        )
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return [
        (vec_id, bytes(code.tolist()).hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, np.transpose(codes), errors, labels)
    ]


@pytest.mark.parametrize("n_entries", [1, 2, 16, 64, 65, 256])
@pytest.mark.parametrize("spread", [2, 10**8])
def test_sliced_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    n_entries, spread
):
    rng = np.random.default_rng(n_entries)
    centroids, points = (
        rng.integers(-spread, spread, (n, 4)) for n in (n_entries, 2000)
    )
    actual = SlicedCodebook(centroids).nearest(points)
    assert np.array_equal(actual, reference_nearest(points, centroids))


def test_candidates_are_exactly_the_centroids_inside_the_search_hypercube():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 1000, (200, 3))
    points = centroids[:50] + rng.integers(-3, 4, (50, 3))
    codebook = SlicedCodebook(centroids)
    radii = codebook.radii(points)
    in_hypercube = np.abs(points[:, None] - centroids).max(axis=2) <= radii[:, None]
    assert np.array_equal(codebook.candidates(points, radii), np.nonzero(in_hypercube))
    assert in_hypercube.mean() < 0.2


@pytest.mark.parametrize("n_plain", [3, 300])
def test_edge_case_rows_and_duplicate_vectors_match_reference(
    spark, tmp_path, monkeypatch, n_plain
):
    monkeypatch.setattr("covershift.llm.frames.MAX_BROADCAST_BYTES", 0)
    random_vectors = np.random.default_rng(1).normal(size=(n_plain, 19)).tolist()
    rows = [(n, random_vectors[n % 3 and n], n % 4 or None) for n in range(n_plain)]
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 0.0],
        [],
        [-1e-9, 0.5],
        [0.0] * 19,
    ]
    rows += [(-n, vector, 1) for n, vector in enumerate(edge_cases)] + [
        rows[1],
        (None, random_vectors[2], 7),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_tuples(queries.embedding_codes(spark, str(tmp_path)))
    assert Counter(actual) == Counter(reference_codes(rows))


def test_small_dataset_round_trips_and_invalid_vectors_are_rejected(spark):
    rows = [(n, [n / 4, -n / 2, 1.0, 0.25], 0) for n in range(5)]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    codebooks = train_codebooks(vectors_df, n_parts=2, passes=1)
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert [
        (n, [*codebooks.decode(code)], error)
        for n, code, error in collect_tuples(encoded_df)
    ] == rows
    assert "Exchange" not in get_executed_plan(encoded_df)
    for vector, error_message in (
        ([1.0] * 5, "at most 4 components"),
        ([1e30], "smaller scale"),
    ):
        with pytest.raises(PySparkException, match=error_message):
            encode_vectors(
                spark.createDataFrame([(1, vector, 0)], SCHEMA), codebooks
            ).collect()


def test_sample_embedding_codes_match_reference(spark, medium_dir, sample_result):
    rows = collect_tuples(queries.read_table(spark, medium_dir, "embeddings"))
    assert collect_tuples(sample_result(queries.embedding_codes)) == reference_codes(
        rows
    )
