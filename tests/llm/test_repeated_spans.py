"""Tests for exact substring deduplication against a brute-force sliding-window count."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covershift.llm import queries
from covershift.llm.repeated_spans import remove_repeated_spans
from covershift.llm.suffix_sort import find_tied_suffixes
from tests.builders import collect_tuples
from tests.llm.corpus import documents, edge_case_rows


def brute_force_remove_spans(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size in bytes, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        is_removed = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                is_removed[start : start + length] = True
        n_spans = int(np.count_nonzero(np.diff(is_removed, prepend=False) & is_removed))
        results.append(
            (
                doc_id,
                len(text),
                n_spans,
                np.frombuffer(text, "u1")[~is_removed].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    result_rows = remove_repeated_spans(documents(spark, rows), length).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_remove_spans(rows, length))


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 97, 255]), max_size=90), st.integers(1, 20)
)
def test_radix_sort_orders_and_groups_tied_suffixes(values, depth):
    data = bytes(values)
    starts = np.arange(max(len(values) - depth + 1, 0))
    tied_starts, is_first = find_tied_suffixes(np.frombuffer(data, "u1"), starts, depth)
    sorted_prefixes = sorted(data[start : start + depth] for start in starts)
    groups = [
        group
        for _, members in groupby(sorted_prefixes)
        if len(group := list(members)) > 1
    ]
    assert [data[start : start + depth] for start in tied_starts] == sum(groups, [])
    assert is_first.tolist() == [
        not index for group in groups for index in range(len(group))
    ]


def test_spans_at_length_threshold_and_edge_case_rows(spark):
    rng = Random(0)
    long_span, short_span, intra_doc_span, split_span = (
        rng.randbytes(200).hex() for _ in range(4)
    )
    texts = [
        *(f"{delimiter}{long_span[:200]}{delimiter}" for delimiter in "AB"),
        *(f"{delimiter}{short_span[:199]}{delimiter}" for delimiter in "CD"),
        f"{intra_doc_span}E{intra_doc_span}F",
        split_span[:150],
        split_span[150:300],
        split_span[:300],
        "漢" * 70 + "é",
        "漢" * 70 + "è",
        "ab" * 100,
        "cd" * 101,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 200)


@pytest.mark.parametrize("length", [3, 21])
def test_skewed_anchors_are_sorted_in_slices(spark, as_if_large, monkeypatch, length):
    monkeypatch.setattr("covershift.llm.repeated_spans.SLICE_SUFFIXES", 16)
    monkeypatch.setattr("covershift.llm.repeated_spans.STEP_WINDOWS", 97)
    rng = Random(length)
    alphabet = "aaaab" if length > 3 else "abcdefghijklmnopqrstuvwxyz"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(150)]
    assert_matches_brute_force(
        spark, [*enumerate(texts + texts[:1] * 60), *[(7, texts[7])] * 3], length
    )


def test_sample_document_digests_match_brute_force(spark, small_dir, sample_result):
    rows = collect_tuples(queries.read_table(spark, small_dir), "doc_id", "text")
    assert collect_tuples(sample_result(queries.exact_repeats)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, n_spans, remaining in brute_force_remove_spans(rows, 200)
    ]
