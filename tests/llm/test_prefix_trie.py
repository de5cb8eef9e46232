"""Tests for the trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import pytest

from covershift.llm import queries
from covershift.llm.prefix_trie import build_trie, order_turns
from tests.builders import collect_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_report(rows: list[tuple], extra_conv_ids=()) -> list[tuple]:
    conversations = defaultdict(list)
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in sorted({*conversations, *extra_conv_ids} - {None}):
        path = tuple(turn[2:] for turn in sorted(conversations[conv_id]))
        terminal_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    report = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        report.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                child_counts[node],
                sum(not child_counts[prefix] for prefix in subtree),
                sum(
                    (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                    for prefix in subtree
                    if prefix
                ),
                hashlib.sha256(
                    ",".join(map(str, terminal_ids[node])).encode()
                ).hexdigest(),
            )
        )
    return sorted(report, key=lambda row: row[:2])


def run_trie_report(spark, rows: list[tuple], extra_conv_ids=None) -> list[tuple]:
    turns_df = order_turns(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    conv_ids_df = extra_conv_ids and spark.createDataFrame(
        [(n,) for n in extra_conv_ids], "conv_id bigint"
    )
    return collect_tuples(queries.build_trie_report(build_trie(turns_df, conv_ids_df)))


def branching_rows() -> list[tuple]:
    """Build conversations that branch at every depth. A third are duplicates with distant IDs."""
    rng, sequences = Random(0), [["hello", "hi", "hello"]]
    for _ in range(120):
        base = rng.choice(sequences)
        suffix = rng.choices(["a", "bb", "🙂é", ""], k=rng.randint(1, 7))
        sequences.append(base[: rng.randint(0, len(base))] + suffix)
    sequences += [sequences[0]] * 60 + [
        ["a"] * 21,
        ["a"] * 21,
        ["a"] * 16,
        ["a"] * 17 + ["b"],
    ]
    return [
        ((n - 130) * 5000, 10 * turn, ["user", "assistant"][turn % 2], text)
        for n, texts in enumerate(sequences)
        for turn, text in enumerate(texts)
    ]


def test_trie_branching_at_every_depth_matches_reference(spark):
    assert run_trie_report(spark, branching_rows()) == reference_trie_report(
        branching_rows()
    )


def test_handles_conversations_split_across_rows(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("covershift.llm.prefix_trie.ROW_TURNS", 4)
    assert run_trie_report(spark, branching_rows()[::-1]) == reference_trie_report(
        branching_rows()
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 7, "user", "a"),
        (2, 8, "user", "b"),
        (2, 8, "user", "b"),
    ]
    rows += [
        (3, 0, "user", long_text + "x"),
        (4, 0, "user", long_text + "y"),
        (5, 0, "user", long_text + "x"),
    ]
    rows += [
        (6, 0, "ab", "c"),
        (7, 0, "a", "bc"),
        (8, None, "a", "🙂"),
        (8, None, "a", "￿"),
    ]
    rows += [(9, 1, "a", "￿")]
    assert run_trie_report(spark, rows, [0, 1, 77, 77, None]) == reference_trie_report(
        rows, [0, 77]
    )


@pytest.mark.parametrize("turnless", [None, [4, 10]])
def test_trie_without_turns_has_at_most_root_node(spark, turnless):
    assert run_trie_report(spark, [], turnless) == reference_trie_report(
        [], turnless or ()
    )
