"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covershift.llm import queries
from covershift.llm.frames import staging
from covershift.llm.graph import components
from covershift.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from covershift.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.builders import as_dict, collect_tuples
from tests.llm.corpus import (
    documents,
    replace_every_nth_word,
    edge_case_rows,
    prose,
    random_words,
)


def shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(x: Counter, y: Counter) -> Fraction:
    """Compute the probability Jaccard index from its definition, grouping equal terms."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(c, a), Fraction(d, b))
            for (c, d), n in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_duplicate_classes(rows: list[tuple]) -> dict[int, int]:
    doc_shingles, clusters = {n: shingles(text) for n, text in rows}, {
        n: n for n, _ in rows
    }
    for a, b in combinations(doc_shingles, 2):
        if clusters[a] != clusters[b] and not doc_shingles[a].keys().isdisjoint(
            doc_shingles[b]
        ):
            if similarity(doc_shingles[a], doc_shingles[b]) >= Fraction(4, 5):
                low, high = sorted([clusters[a], clusters[b]])
                clusters = {
                    n: low if label == high else label for n, label in clusters.items()
                }
    return clusters


@settings(max_examples=200)
@given(*[st.lists(st.sampled_from("abcd"), max_size=25).map(" ".join)] * 2)
def test_probability_jaccard_matches_definition(left, right):
    weighted_shingles = build_weighted_shingles(pa.array([left, right]), 2)
    expected = float(similarity(shingles(left, 2), shingles(right, 2)))
    assert probability_jaccard(
        weighted_shingles.of(0), weighted_shingles.of(1)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("vocabulary", [3, 40, 9000])
def test_signature_match_rate_approximates_weighted_similarity(vocabulary):
    rng = Random(vocabulary)
    words = [f"w{n}" for n in range(vocabulary)]
    texts = [
        " ".join(rng.choices(words, k=3 * vocabulary) + [w] * vocabulary)
        for w in words[:2]
    ]
    left, right = compute_signatures(build_weighted_shingles(pa.array(texts), 1), 4096)
    expected = float(similarity(*(shingles(text, 1) for text in texts)))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        compute_signatures(build_weighted_shingles(pa.array(texts[1:]), 1), 4096)[0],
        right,
    )


def test_clusters_match_brute_force_with_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("covershift.llm.near_duplicates.TILE_BYTES", 3000)
    rng = Random(0)
    base = prose(rng, 150)
    passage = prose(rng, 80)
    chain = random_words(rng, 400)
    variant = replace_every_nth_word(rng, base, every=30, first=9)
    borderline = random_words(rng, 104)
    texts = [base] * 40 + [base.upper().replace(" ", "\n")]
    texts += [
        replace_every_nth_word(rng, t, 150, first=n)
        for t in (base, variant)
        for n in range(0, 150, 5)
    ]
    texts += [
        f"{passage} {prose(rng, suffix_length)}" for suffix_length in range(2, 50)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(borderline),
        " ".join(borderline[:84]),
        " ".join(borderline[21:]),
    ]
    texts += [
        f"{prose(rng, 30)} {'again and ' * n_repeats}" for n_repeats in (2, 200, 220)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = near_duplicate_classes(documents(spark, rows))
    expected = brute_force_duplicate_classes(rows)
    sizes = Counter(expected.values())
    assert collect_tuples(
        clusters_df, "doc_id", "class_id", "class_size", "is_first"
    ) == [
        (n, cluster_id, sizes[cluster_id], n == cluster_id)
        for n, cluster_id in expected.items()
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = documents(
        spark, [*edge_case_rows(), (1, "two words"), (2, "Two  words"), (3, "two")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, 1, 3, 9000, 9003, 9004, 9005, 9006, 9050, 9050]
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_connected_components_of_path_and_star_graphs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("covershift.llm.graph.BLOCK_LINKS", 150)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    with staging(spark) as stage:
        components_df = components(
            spark.createDataFrame(edges, "node bigint, other bigint"), stage
        )
        roots = as_dict(components_df, "node", "component")
    assert (
        len(roots) == 501
        and len({(node < 1000, root) for node, root in roots.items()}) == 2
    )
    assert roots[0] != roots[1000]


def test_clusters_match_brute_force_on_sample_documents(
    spark, small_dir, sample_result
):
    expected = brute_force_duplicate_classes(
        collect_tuples(queries.read_table(spark, small_dir), "doc_id", "text")
    )
    clusters_df = sample_result(queries.near_duplicate_classes)
    assert as_dict(clusters_df, "doc_id", "class_id") == expected
