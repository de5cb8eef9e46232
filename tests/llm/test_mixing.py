"""Tests for source mixing against a reference implementation of budget redistribution."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from covershift.llm import queries
from covershift.llm.mixing import mix_sources
from tests.builders import collect_tuples
from tests.llm.corpus import documents, get_executed_plan, prose


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sources, cycle((5, 2, 1)))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_mix_accounting(accounting_df, rows: list[tuple]) -> None:
    sizes_by_source = defaultdict(list)
    actual = defaultdict(list)
    for _, text, source in rows:
        sizes_by_source[source].append(size(text))
    for row in accounting_df.collect():
        actual[row.source].append(row)
    targets = reference_source_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    assert actual.keys() == sizes_by_source.keys()
    for source, sizes in sizes_by_source.items():
        assert sorted(row.size for row in actual[source]) == sorted(sizes)
        for row in actual[source]:
            assert (row.source_size, row.target) == (
                sum(sizes),
                pytest.approx(targets[source]),
            )
            assert row.taken in (0, row.size, 2 * row.size)
        assert abs(sum(row.taken for row in actual[source]) - targets[source]) <= max(
            sizes
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    sources = ["big"] * 8 + ["Z", "a", "é", "\uffff", "🙂", "", None, None]
    rows = [(n, prose(rng, rng.randrange(30)), rng.choice(sources)) for n in range(900)]
    edge_cases = [
        (None, "no id", "a"),
        (1, "id\xa0again", "a"),
        (901, None, "mute"),
        (902, " \v", "mute"),
    ]
    return [*rows, *edge_cases, *rows[:5] * 2, (903, prose(rng, 2000), "big")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), **queries.MIX)


def test_each_source_is_within_one_document_of_target(mix, rows):
    assert_mix_accounting(mix.account(), rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", get_executed_plan(mix.account())
    )


def test_schedule_is_ordered_by_finish_time_and_within_budget(mix, rows):
    positions, finish_times, sizes = zip(
        *collect_tuples(mix.turns, "position", "finish", "size")
    )
    assert list(finish_times) == sorted(finish_times) and list(positions) == [
        0,
        *accumulate(sizes[:-1]),
    ]
    assert sum(sizes) <= 1.5 * sum(size(text) for _, text, _ in rows)


def test_schedule_matches_reference_weighted_fair_queuing(mix, rows):
    shuffle_keys = [
        F.xxhash64(F.lit(0), F.lit(epoch), "doc_key", "text_key") for epoch in range(2)
    ]
    docs = mix.sizes.select(
        "queue.source", "row_no", "size", F.array(*shuffle_keys).alias("draws")
    )
    queues = defaultdict(list)
    totals = Counter()
    schedule = []
    for doc in docs.collect():
        queues[doc.source] += [
            (*sort_key, doc.row_no, doc.size) for sort_key in enumerate(doc.draws)
        ]
        totals[doc.source] += doc.size
    sources = sorted(totals, key=lambda source: (source is None, source))
    for rank, (source, weight) in enumerate(zip(sources, cycle((5, 2, 1)))):
        emitted = 0
        target = reference_source_targets(totals)[source]
        for _, _, row_no, n_words in sorted(queues[source]):
            if n_words and emitted < target:
                schedule.append(
                    ((emitted := emitted + n_words) / weight, rank, row_no, n_words)
                )
    schedule.sort()
    ends = accumulate(n_words for *_, n_words in schedule)
    budget = 1.5 * totals.total()
    emitted = [
        (entry[0], *entry[2:]) for entry, end in zip(schedule, ends) if end <= budget
    ]
    assert [
        entry[1:]
        for entry in collect_tuples(mix.turns, "position", "finish", "row_no", "size")
    ] == emitted


def test_long_text_is_not_truncated_and_position_column_is_overwritten(spark):
    docs = documents(spark, [(1, "word " * 500_000, "a"), (2, "short one", "b")])
    mixed_df = mix_sources(docs, [1]).documents("position")
    assert mixed_df.columns == docs.columns
    assert [(row.doc_id, row.position) for row in mixed_df.collect()] == [
        (2, 0),
        (1, 2),
    ]


def test_mixed_documents_match_accounting(mix):
    word_counts, mixed_df = Counter(), mix.documents()
    for doc_id, n_words in collect_tuples(mix.account(), "doc_id", "taken"):
        word_counts[doc_id] += n_words
    for doc_id, text in collect_tuples(mixed_df, "doc_id", "text"):
        word_counts[doc_id] -= size(text)
    assert mixed_df.columns == mix.docs.columns and not any(word_counts.values())


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, mix, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr("covershift.llm.frames.MAX_BROADCAST_BYTES", 0)
    reordered_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(5), **queries.MIX
    )
    assert collect_tuples(reordered_mix.account()) == collect_tuples(mix.account())


def test_named_weights_hold_in_every_prefix(spark):
    docs = documents(
        spark, [(n, "one two", ["a", None, "unnamed"][n % 3]) for n in range(300)]
    )
    mixed_df = mix_sources(docs, {"a": 3, None: 1}, budget_share=0.4).documents("at")
    sources = [source for _, source in collect_tuples(mixed_df, "at", "source")]
    assert sources == ["a", "a", "a", None] * 30


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, []), [1, -1])


def test_mix_accounting_on_sample_documents(spark, medium_dir, sample_result):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir), "doc_id", "text", "source"
    )
    assert_mix_accounting(sample_result(queries.source_mix), rows)
