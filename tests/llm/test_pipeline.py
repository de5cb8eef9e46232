"""End-to-end pipeline tests on a synthetic corpus with data for each stage to filter out."""

from collections import Counter
from itertools import accumulate
from random import Random

import corpus_pipeline
from tests.builders import collect_tuples
from tests.llm.corpus import documents, replace_every_nth_word, prose, random_words


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(0)
    question = prose(rng, 30)
    clean = [(n, prose(rng, 100), "ab"[n % 2]) for n in range(120)]
    low_quality = [(n, " | ".join(random_words(rng, 50)), "a") for n in range(200, 240)]
    duplicates = [
        (300, *clean[0][1:]),
        (301, replace_every_nth_word(rng, clean[1][1], 100), "b"),
        clean[2],
    ]
    contaminated = [(400, f"{prose(rng, 70)} {question}", "a"), (None, question, None)]
    labels = [(row[0], 1) for row in clean[::2]] + [
        (row[0], 0) for row in low_quality[::2]
    ]
    rows = [*clean, *low_quality, *duplicates, *contaminated, (500, None, None)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, question)])
    result = corpus_pipeline.run(spark, corpus_dir)
    starts, ids, sizes = zip(*collect_tuples(result, "start", "doc_id", "n_tokens"))
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    # The first source is capped at 12,000 of the 18,000-word budget, leaving 6,000 for the second.
    assert Counter(ids) == {n: 2 - n % 2 for n in range(120)}
    # Tokens follow the mix order: a 5:2 document ratio until the first source is exhausted.
    for length in range(7, 169, 7):
        assert sum(n % 2 for n in ids[:length]) == length * 2 // 7


def test_long_text_is_not_truncated(spark, tmp_path):
    rows = [(n, prose(Random(n), 150_000), "a") for n in range(2)]
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    ids, sizes = zip(*collect_tuples(result, "doc_id", "n_tokens"))
    assert sorted(Counter(ids).values()) == [1, 2] and min(sizes) > 150_000


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
