"""Tests for quality ranking, evaluated on held-out labels. The junk text is synthetic."""

import codecs
from collections import Counter
from itertools import pairwise
from random import Random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from covershift.llm import quality, queries
from covershift.llm.batches import window_hashes
from covershift.llm.text_features import extract_text_features
from tests.builders import collect_tuples
from tests.llm.corpus import documents, edge_case_rows, prose, random_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def random_junk_text(rng: Random) -> str:
    words = random_words(rng, rng.randrange(20, 200))
    return rng.choice(
        [" | ".join(words), "### ".join(words), " ".join(words[:2] * len(words))]
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    texts = [
        prose(rng, rng.randint(20, 199)) if n % 4 else random_junk_text(rng)
        for n in range(600)
    ]
    return documents(spark, [*enumerate(texts), *edge_case_rows()])


@pytest.fixture(scope="module")
def labels(spark):
    valid_rows = [(n, int(n % 4 > 0)) for n in range(400)]
    invalid_rows = [(None, 1), (1, None), (2, 0), (3, 7), (77_777, 1)]
    return spark.createDataFrame(
        valid_rows + valid_rows[:9] + invalid_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def ranked(docs, labels):
    return quality.rank_corpus(docs, labels, max_examples=80)


def plain_features(text: str) -> tuple[list[float], np.ndarray]:
    """Compute reference word-level features and hashed n-gram features for a text."""
    words = [word.encode() for word in text.lower().split()]
    text_bytes = text.lower().encode()
    n_words = max(len(words), 1)
    word_trigrams = list(zip(words, words[1:], words[2:]))
    counts = [
        sum(len(word.decode()) <= 3 for word in words),
        sum(a == b for a, b in pairwise(words)),
        len(words) - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
        len(word_trigrams) - len(set(word_trigrams)),
    ]
    log_lengths = [np.log(n_words), np.log1p(len(b"".join(words).decode()) / n_words)]
    hashes = np.array([*map(xxh3_64_intdigest, words)], np.uint64)
    byte_trigrams = [
        int.from_bytes(text_bytes[n : n + 3]) for n in range(len(text_bytes) - 2)
    ]
    bucket_ids = [
        [value * 0x9E3779B1 % 2**32 >> 22 for value in byte_trigrams],
        [int(value) >> 54 for value in (*hashes, *window_hashes(hashes, 2))],
    ]
    frequencies = [
        ids.count(bucket) / max(len(ids), 1)
        for ids in bucket_ids
        for bucket in range(1024)
    ]
    return log_lengths + [count / n_words for count in counts], 255 * np.sqrt(
        frequencies
    )


def test_text_features_match_reference():
    rng = Random(2)
    texts = [
        "",
        "a",
        "Él él  ÉL",
        *(prose(rng, 90) for _ in range(5)),
        random_junk_text(rng),
        " ",
    ]
    [actual] = extract_text_features(pa.array(texts))
    expected_surface, expected_ngrams = map(np.array, zip(*map(plain_features, texts)))
    assert actual.surface[:, -7:] == pytest.approx(expected_surface, abs=1e-6)
    assert np.abs(actual.grams - expected_ngrams).max() < 0.501


def test_pairwise_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    flip_mask = rng.random(len(differences)) > 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    differences[flip_mask] *= -1
    fitted_weights = quality.fit_pairwise_weights(
        lambda: rng.choice(differences, 256), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_select_drops_unseen_junk_and_keeps_prose_with_all_columns(docs, ranked):
    selected_df = ranked.select(docs)
    assert selected_df.columns == docs.columns
    unseen_ids = collect_tuples(
        selected_df.where("doc_id BETWEEN 400 AND 599 OR doc_id = 9050"), "doc_id"
    )
    assert unseen_ids == [(n,) for n in range(400, 600) if n % 4] + [(9050,)] * 3


def test_every_document_is_scored_from_its_text_only(docs, ranked):
    scores = collect_tuples(ranked.scores())
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    repartitioned_df = docs.repartition(3).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    strengths = collect_tuples(
        repartitioned_df.select("doc_id", ranked.ranking.strength())
    )
    assert strengths == collect_tuples(ranked.strengths, "doc_id", "strength")


def test_trailing_junk_lowers_score_of_long_text(spark, ranked):
    clean_text = prose(Random(1), 20_000)
    pair_df = documents(spark, [(0, clean_text), (1, clean_text + " | ###" * 20_000)])
    (_, clean_score), (_, junk_score) = collect_tuples(
        pair_df.select("doc_id", ranked.ranking.strength())
    )
    assert junk_score < clean_score


def test_explicit_quantile_sets_rejection_rate(docs, labels):
    median_ranked = quality.rank_corpus(docs, labels, quantile=0.5)
    rejection_rate = 1 - median_ranked.select(docs).count() / docs.count()
    assert (
        rejection_rate == pytest.approx(median_ranked.quantile)
        and 0.47 < rejection_rate <= 0.5
    )
    bins = np.floor(
        np.ravel(collect_tuples(median_ranked.strengths, "strength"))
        * quality.STEPS_PER_UNIT
    )
    assert rejection_rate == pytest.approx(np.mean(bins < bins[len(bins) // 2]))


def test_default_quantile_stays_at_labelled_junk_rate_when_unlabelled_junk_is_added(
    spark, docs, labels, ranked
):
    junk_df = documents(
        spark, [(n, random_junk_text(Random(n))) for n in range(1000, 1400)]
    )
    ranked_with_junk = quality.rank_corpus(docs.union(junk_df), labels, max_examples=80)
    assert (
        ranked_with_junk.threshold < ranked.threshold
        and abs(ranked_with_junk.quantile - 0.25) < 0.07
    )


def test_rot13_sample_documents_are_rejected(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, t) for t in ("documents", "labels")
    )
    ranked = queries.rank_by_quality(docs, medium_dir)
    high_quality_df = docs.join(labels.where("quality = 1"), "doc_id").where(
        queries.is_held_out()
    )
    rot13_text = F.translate(
        "text", ascii_letters, codecs.encode(ascii_letters, "rot13")
    )
    for corrupted_text in (rot13_text, F.reverse(rot13_text)):
        selected_df = high_quality_df.withColumn("text", corrupted_text).where(
            ranked.ranking.strength() >= ranked.threshold
        )
        assert selected_df.count() < 0.1 * high_quality_df.count()


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_rejects_nothing_without_negative_labels(spark, known):
    for rows in ([], [(1, "a"), (2, None), (3, "###")]):
        docs_df = documents(spark, rows)
        ranked = quality.rank_corpus(
            docs_df, spark.createDataFrame(known, LABELS_SCHEMA)
        )
        assert ranked.select(docs_df).count() == len(rows)


def test_held_out_accuracy_on_sample_documents(spark, medium_dir, sample_result):
    scores_df = sample_result(queries.quality_scores)
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(F.avg(F.expr("int(predicted = quality)"))).first()[0] >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    baseline, after_flip = (
        collect_tuples(queries.quality_scores(spark, d))
        for d in (small_dir, str(tmp_path))
    )
    assert baseline == after_flip
