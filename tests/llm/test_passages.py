"""Test chaining and alignment against quadratic references, and search on synthetic duplicates."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covershift.llm import queries
from covershift.llm.alignment import compute_gap_edit_distances
from covershift.llm.chaining import Anchor, compute_chain_scores
from covershift.llm.passages import SPAN_COLUMNS, find_passages, remove_passages
from tests.builders import collect_tuples
from tests.llm.corpus import (
    documents,
    replace_every_nth_word,
    edge_case_rows,
    prose,
    random_words,
)
from tests.running import configured


def edit_distance(one: list, other: list) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_docs_sharing_windows(rows: list[tuple], width: int = 50) -> list[set]:
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").lower().split()
        for start in range(len(words) - width + 1):
            doc_ids_by_window[hash(tuple(words[start : start + width]))].add(doc_id)
    return [ids for ids in doc_ids_by_window.values() if len(ids) > 1]


@settings(max_examples=200)
@given(
    st.lists(
        st.builds(Anchor, *[st.integers(0, 80)] * 2, st.integers(4, 15)), min_size=1
    )
)
def test_chain_scores_match_brute_force(anchors):
    best_scores = {}
    for b in sorted(anchors):
        gaps = {
            a: (b.x - a.x - a.size + 3, b.y - a.y - a.size + 3) for a in best_scores
        }
        gains = [
            best_scores[a] - 0.25 * sum(gap) for a, gap in gaps.items() if min(gap) >= 0
        ]
        best_scores[b] = b.size + max([0, *gains])
    assert compute_chain_scores(anchors, gap_cost=0.25, overlap=3)[0] == [
        best_scores[a] for a in anchors
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 2), max_size=60)] * 2),
        min_size=1,
        max_size=4,
    )
)
def test_gap_cost_equals_edit_distance_within_budget(gaps):
    sides = list(zip(*gaps))
    left, right = (np.array([*sum(side, []), 0]) for side in sides)
    x, y = (np.cumsum([0, *map(len, side)]) for side in sides)
    bounds = np.array([x[:-1], x[1:], y[:-1], y[1:]])
    distances = [*map(edit_distance, *sides)]
    assert (
        compute_gap_edit_distances(left, right, bounds, np.array(distances)).tolist()
        == distances
    )
    replacement_costs = [max(map(len, gap)) for gap in gaps]
    assert (
        compute_gap_edit_distances(
            left, right, bounds, np.array(distances) - 1
        ).tolist()
        == replacement_costs
    )


@pytest.fixture(scope="module")
def planted() -> dict:
    rng = Random(0)
    passage = random_words(rng, 120)
    short_passage = random_words(rng, 50)
    quotes = {
        1: " ".join(passage),
        2: "\n".join(passage).upper(),
        3: replace_every_nth_word(rng, " ".join(passage), every=17, first=16),
        4: " ".join(
            passage[:40] + random_words(rng, 3) + passage[40:80] + passage[84:]
        ),
        5: " ".join(short_passage),
        6: " ".join(short_passage),
        7: " ".join(short_passage[:49]),
        8: " ".join(rng.sample(passage, len(passage))),
        9: " ".join(passage[80:] + passage[40:80] + passage[:40]),
    }
    return {
        n: f"{prose(rng, 29)} <{n} {x} {n}> {prose(rng, 29)}" for n, x in quotes.items()
    }


def test_aligns_edited_passages_and_ignores_short_or_shuffled_ones(spark, planted):
    matches = find_passages(documents(spark, planted.items()))
    columns = (
        "doc_id",
        "source_id",
        "start",
        "end",
        "source_start",
        "source_end",
        "edits",
    )
    assert collect_tuples(matches, *columns) == [
        (2, 1, 30, 150, 30, 150, 0),
        (3, 1, 30, 148, 30, 148, 6),
        (4, 1, 30, 149, 30, 150, 7),
        (6, 5, 30, 80, 30, 80, 0),
    ]


def replace_words_at(passage: list[str], positions) -> list[str]:
    return [
        f"x{word}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def embed_quotes_in_docs(rng: Random, quotes: list[list[str]]) -> list[tuple]:
    """Build one document per quote, with the quote starting at word offset 31."""
    return [
        (n, f"{prose(rng, 30)} <{n} {' '.join(quote)} {n}> {prose(rng, 30)}")
        for n, quote in enumerate(quotes)
    ]


def test_finds_short_passages_up_to_max_edit_ratio(spark):
    rng, quotes = Random(3), []
    for size, edit_percent, _ in product((50, 60, 80), (10, 15, 20), range(10)):
        passage = random_words(rng, size)
        positions = rng.sample(range(1, size - 1), size * edit_percent // 100)
        quotes += [passage, replace_words_at(passage, positions)]
    rows = embed_quotes_in_docs(rng, quotes)
    columns = (
        "doc_id",
        "source_id",
        "start",
        "end",
        "source_start",
        "source_end",
        "edits",
    )
    matches = collect_tuples(find_passages(documents(spark, rows)), *columns)
    assert {row[:2] for row in matches} == {(n + 1, n) for n in range(0, len(rows), 2)}
    for doc_id, source_id, start, end, source_start, source_end, edits in matches:
        doc_words = rows[doc_id][1].split()
        source_words = rows[source_id][1].split()
        assert (
            edit_distance(doc_words[start:end], source_words[source_start:source_end])
            <= edits
        )
        assert end - start >= max(50, 5 * edits)


def test_matches_with_single_seed_but_not_above_edit_limit(spark):
    rng = Random(4)
    passage = random_words(rng, 50)
    other = random_words(rng, 50)
    positions = range(6, 46, 4)
    quotes = [
        passage,
        replace_words_at(passage, positions),
        other,
        replace_words_at(other, [*positions, 46]),
    ]
    matches = find_passages(documents(spark, embed_quotes_in_docs(rng, quotes)))
    assert collect_tuples(matches, "doc_id", "source_id", "start", "end", "edits") == [
        (1, 0, 31, 81, 10)
    ]


def best_local_alignment(words: list[str], other: list[str]) -> tuple[int, int, int]:
    """Return (start, end, edits) for the span of ``words`` maximizing ``length - 2 * edits``."""
    prev_row = [(0, 0, 0)] * (len(other) + 1)
    best = (0, 0, 0, 0)
    for end, word in enumerate(words, start=1):
        row = [(0, end, 0)]
        for j, other_word in enumerate(other):
            transitions = [
                (prev_row[j], 1, word != other_word),
                (prev_row[j + 1], 1, 1),
                (row[j], 0, 1),
            ]
            candidates = [
                (s + n - 2 * cost, start, e + cost)
                for (s, start, e), n, cost in transitions
            ]
            row.append(max((0, end, 0), *candidates))
            best = max(best, (row[-1][0], -end, *row[-1][1:]))
        prev_row = row
    return best[2], -best[1], best[3]


def with_edit_bursts(rng: Random, passage: list[str]) -> list[str]:
    """Copy ``passage``, replacing, inserting or deleting a sixth of its words in 1-4 bursts."""
    edited = list(passage)
    n_bursts = rng.randint(1, 4)
    burst_size = len(passage) // 6 // n_bursts
    for _ in range(n_bursts):
        start = rng.randrange(len(edited) - burst_size)
        n_deleted, n_inserted = rng.choice(
            [(burst_size, burst_size), (0, burst_size), (burst_size, 0)]
        )
        edited[start : start + n_deleted] = random_words(rng, n_inserted)
    return edited


def test_search_covers_passages_found_by_pairwise_alignment(spark, monkeypatch):
    monkeypatch.setattr("covershift.llm.batches.SLICE_BYTES", 2000)
    monkeypatch.setattr("covershift.llm.parcels.FAN_OUT_BITS", 3)
    monkeypatch.setattr("covershift.llm.parcels.CHUNK_BYTES", 0)
    rng = Random(6)
    originals = [random_words(rng, rng.randint(45, 200)) for _ in range(30)]
    rows = embed_quotes_in_docs(
        rng, originals + [with_edit_bursts(rng, passage) for passage in originals]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches = collect_tuples(
            find_passages(documents(spark, rows)), "doc_id", "source_id", *SPAN_COLUMNS
        )
    texts = [text.split() for _, text in rows]
    covered = defaultdict(set)
    for doc_id, source_id, start, end, source_start, source_end, edits in matches:
        spans = texts[doc_id][start:end], texts[source_id][source_start:source_end]
        assert edit_distance(*spans) <= edits and end - start >= max(50, 5 * edits)
        covered[source_id, doc_id].update(range(start, end))
    n_passages = 0
    bigrams = [set(zip(text, text[1:])) for text in texts]
    for earlier, later in combinations(range(len(rows)), 2):
        # Each edit breaks up to two bigrams, so a matching passage retains at least 29.
        if len(bigrams[earlier] & bigrams[later]) > 20:
            start, end, edits = best_local_alignment(texts[later], texts[earlier])
            if end - start >= max(50, 5 * edits):
                n_passages += 1
                assert covered[earlier, later] >= set(range(start, end))
    assert n_passages > 20


def test_alignment_spans_long_edit_bursts_and_seedless_regions(spark):
    rng, quotes = Random(7), []
    edit_cases = [
        (90, lambda passage: passage[:45] + random_words(rng, 17) + passage[45:]),
        (1600, lambda passage: passage[:800] + random_words(rng, 400) + passage[800:]),
        (600, lambda passage: replace_words_at(passage, range(10, 597, 6))),
        (5000, lambda passage: replace_words_at(passage, range(3, 4990, 6))),
        (
            700,
            lambda passage: replace_words_at(
                passage, {*range(300, 350), *range(350, 697, 6)}
            ),
        ),
    ]
    for size, apply_edits in edit_cases:
        quotes += [passage := random_words(rng, size), apply_edits(passage)]
    matches = find_passages(documents(spark, embed_quotes_in_docs(rng, quotes)))
    expected = [(n, n - 1, 31, 31 + len(quotes[n])) for n in range(1, len(quotes), 2)]
    assert (
        sorted(set(collect_tuples(matches, "doc_id", "source_id", "start", "end")))
        == expected
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark, as_if_large):
    rng = Random(1)
    passage = prose(rng, 60)
    unique_texts = {n: f" {prose(rng, 20)} #{n}\n" for n in range(300)}
    rows = [(n, text + passage * (n % 3 == 0)) for n, text in unique_texts.items()]
    result = remove_passages(documents(spark, rows + edge_case_rows()))
    unchanged = [(n, text or "", 0, []) for n, text in edge_case_rows() + [rows[0]]]
    unchanged += [(n, text, 0, []) for n, text in rows if n % 3]
    expected = unchanged + [(n, unique_texts[n], 60, [0]) for n in range(3, 300, 3)]
    actual = collect_tuples(result, "doc_id", "text", "n_words_removed", "source_ids")
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_finds_passage_whose_phrases_appear_in_earlier_documents(spark):
    rng = Random(2)
    passage = random_words(rng, 50)
    phrases = [" ".join(passage[start : start + 20]) for start in range(0, 31, 2)]
    quotes = phrases + [" ".join(passage)] * 2
    texts = [f"{prose(rng, 30)} <{n} {quote} {n}>" for n, quote in enumerate(quotes)]
    matches = find_passages(documents(spark, enumerate(texts)))
    assert collect_tuples(matches, "doc_id", "source_id", "start", "end") == [
        (17, 16, 31, 81)
    ]


def test_finds_edited_passage_whose_phrases_appear_in_earlier_documents(spark):
    rng, quotes, expected = Random(5), [], []
    edit_cases = [
        (50, lambda passage: replace_words_at(passage, [25])),
        (50, lambda passage: [*passage[:25], "inserted", *passage[25:]]),
        (60, lambda passage: passage[:20] + passage[22:40] + passage[41:]),
        (99, lambda passage: replace_words_at(passage, range(7, 92, 7))),
    ]
    for size, apply_edits in edit_cases:
        passage = random_words(rng, size)
        quotes += [passage[start : start + 30] for start in range(size - 29)]
        quotes += [passage, apply_edits(passage)]
        expected.append((len(quotes) - 1, len(quotes) - 2, 31, 31 + len(quotes[-1])))
    matches = find_passages(documents(spark, embed_quotes_in_docs(rng, quotes)))
    assert set(collect_tuples(matches, "doc_id", "source_id", "start", "end")) == set(
        expected
    )


@pytest.mark.parametrize("n_before", [60, 4000])
def test_repetitive_text_is_covered_by_few_passages(spark, n_before):
    docs = documents(spark, [(1, "la " * n_before), (2, "la " * 5000)])
    spans = collect_tuples(find_passages(docs), "start", "end")
    assert {position for span in spans for position in range(*span)} == set(range(5000))
    assert len(spans) <= 2 * 5000 / 50


def test_removes_shared_fifty_word_windows_from_sample_documents(
    spark, medium_dir, sample_result
):
    duplicate_groups = find_docs_sharing_windows(
        collect_tuples(queries.read_table(spark, medium_dir), "doc_id", "text")
    )
    result = collect_tuples(
        sample_result(queries.fuzzy_repeats), "doc_id", "text", "n_passages"
    )
    duplicate_ids = {doc_id for ids in duplicate_groups for doc_id in ids - {min(ids)}}
    modified_ids = {doc_id for doc_id, _, n_passages in result if n_passages}
    assert duplicate_ids <= modified_ids and len(modified_ids) < 1.2 * len(
        duplicate_ids
    )
    assert find_docs_sharing_windows([row[:2] for row in result]) == []
