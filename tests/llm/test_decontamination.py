"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import re
from itertools import product
from random import Random

import pytest

from covershift.llm import queries
from covershift.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    with_templates,
)
from tests.builders import as_dict, collect_tuples
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "On a walk {0} covers {2} {4} and then meets {1}, who has covered {3} {4}. How much further "
    "than {1} did {0} go, if the {2} is counted from the gate of the farm?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "Tobin", 12, 7, "km")
SHORT_QUESTION = "which river feeds both lakes?"
CASES = {
    1: (ORIGINAL_QUESTION, (True, False)),
    2: (ORIGINAL_QUESTION.upper().replace(" ", " \n").replace(",", ""), (True, False)),
    3: (
        QUESTION_TEMPLATE.format("Ilse", "Ömer", "3,500.5", "nine", "miles"),
        (True, True),
    ),
    4: (" ".join(ORIGINAL_QUESTION.split()[-17:]), (True, False)),
    5: (SHORT_QUESTION, (True, False)),
    6: (
        QUESTION_TEMPLATE.format("Ilse", "Ilse", 3, 2, "miles").partition(", if")[0],
        (False, False),
    ),
    7: (" ".join(ORIGINAL_QUESTION.split()[-9:]), (False, False)),
    8: (" ".join(sorted(ORIGINAL_QUESTION.split())), (False, False)),
    9: ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", (False, False)),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
    ]
    items.append((5, "9 8 7 6 5 4 3 2 1 0 9 8 7 6"))
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    rows = [
        (n, f"{prose(rng, 40)}. {text} {prose(rng, 40)}")
        for n, (text, _) in CASES.items()
    ]
    rows += [
        (10, f"{prose(rng, 30_000)}. {ORIGINAL_QUESTION}"),
        (11, ORIGINAL_QUESTION),
        (11, "another text"),
    ]
    return documents(spark, rows + edge_case_rows())


def test_numbers_names_and_units_become_typed_placeholders(spark):
    texts = spark.createDataFrame([("then Mara paid $4.50 for two kg",)], "text string")
    template = "then <name> paid <unit> <number> for <number> <unit>"
    assert with_templates(texts).first().template == template.split()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_flags_leaks_without_false_positives(
    docs, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("covershift.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    flags = flag_contaminated(docs, benchmark)
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(flags))
    rows = collect_tuples(
        flags, "doc_id", "contaminated", "reparameterised", "n_items", "item_id"
    )
    assert len(rows) == docs.count()
    assert {r[0]: r[1:3] for r in rows if r[0] in CASES} == {
        n: c[1] for n, c in CASES.items()
    }
    assert [r for r in rows if r[1] and r[0] > 9] == [
        (n, True, False, 2, 1) for n in (10, 11)
    ]


def test_mostly_numeric_items_match_verbatim_or_on_literal_words(spark):
    median_question = "What is the median of 12 7 93 41 5 68 30 22 19 84 56 3 77 10?"
    items = [(1, median_question), (2, "17 + 25 * 3 - 96 / 8 = ?"), (3, SHORT_QUESTION)]
    cases = [
        (median_question, 1),
        (median_question.upper().replace(" ", " ,\n"), 1),
        (items[1][1], 2),
        ("Which river Feeds both Lakes?", 3),
        ("18 + 26 * 4 - 97 / 9 = ?", None),
        ("What is the sum of 1 2 3 4 5 6 7 8 9 10 11 12 13 14?", None),
        ("What is the median of 1 2 3 4 5 6 7 8 9 10 11 12 13 14?", 1),
    ]
    docs = documents(
        spark, [(n, f"so we ask: {text} and wait") for n, (text, _) in enumerate(cases)]
    )
    flags = flag_contaminated(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    )
    expected = [
        (n, item_id, float(bool(item_id)), n == 6)
        for n, (_, item_id) in enumerate(cases)
    ]
    assert (
        collect_tuples(flags, "doc_id", "item_id", "coverage", "reparameterised")
        == expected
    )


def reference_leak_coverage(item, doc) -> float:
    """Compute the item's coverage by brute force over all offsets, or 0 if it has not leaked."""
    n_tokens, covered = len(item.tokens), set()
    window_size = min(n_tokens, 8)

    def keep_full_windows(positions: set[int]) -> set[int]:
        windows = (set(range(start, start + window_size)) for start in positions)
        return set().union(*(window for window in windows if window <= positions))

    for offset in range(-n_tokens, len(doc.tokens)):
        aligned = {
            i: doc.tokens[i + offset]
            for i in range(n_tokens)
            if 0 <= i + offset < len(doc.tokens)
        }
        exact_matches = {i for i in aligned if aligned[i] == item.tokens[i]}
        template_matches = keep_full_windows(
            exact_matches
            | {i for i in aligned if doc.template[i + offset] == item.template[i]}
        )
        conflicts = {
            i
            for i, j in product(template_matches, template_matches)
            if item.template[i] == item.template[j]
            and (item.tokens[i] == item.tokens[j]) != (aligned[i] == aligned[j])
            and (aligned[i] != aligned[j] or item.template[i] == "<name>")
        }
        name_conflicts = {i for i in conflicts if item.template[i] == "<name>"}
        valid_matches = keep_full_windows(
            template_matches - name_conflicts
        ) - conflicts | keep_full_windows(exact_matches)
        word_matches = {
            i for i in valid_matches & exact_matches if item.template[i] != "<number>"
        }
        covered |= (
            valid_matches
            if len(word_matches | keep_full_windows(exact_matches)) >= 4
            else set()
        )
    return len(covered) / n_tokens if len(covered) >= min(13, n_tokens / 2) else 0


def test_reparameterised_leaks_match_reference_implementation(spark):
    templates = [
        "{a} has {m} {u} and {b} has {n} {u}. {c} has 9 {v} and {d} has 2 {v}. Who has most?",
        "{a} buys {m} pens for {n} {u}. How much does one pen cost?",
        "if {a} gives {b} {m} {u} of rope and {b} then gives {c} {n} {v} of it, what has {a} left",
        "add {m} to {n} and halve it",
        "The",
    ]
    original_values = {
        "a": "Tom",
        "b": "Anna",
        "c": "Ben",
        "d": "Eva",
        "m": 3,
        "n": 3,
        "u": "kg",
        "v": "kg",
    }
    alternate_values = {
        "a": "Ilse",
        "b": "Ömer",
        "c": "Kai",
        "d": "Lu",
        "m": 4,
        "n": 6,
        "u": "lb",
        "v": "lb",
    }
    rng = Random(1)
    texts = [template.format(**alternate_values) for template in templates]
    for template in templates * 30:
        key_groups = "abcd", "mn", "uv"
        values = {
            k: rng.choice([original_values, alternate_values])[rng.choice(keys)]
            for keys in key_groups
            for k in keys
        }
        words = template.format(**values).split()[rng.choice([0, 0, 2, 5]) :]
        words.insert(rng.randrange(3 * len(words) + 1), "indeed")
        texts.append(f"{prose(rng, rng.randrange(3))} {' '.join(words)}")
    items = [
        (n, template.format(**original_values)) for n, template in enumerate(templates)
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, enumerate(texts))
    pairs = product(*(with_templates(df).collect() for df in (benchmark, docs)))
    expected = {
        (d.doc_id, i.item_id): coverage
        for i, d in pairs
        if (coverage := reference_leak_coverage(i, d))
    }
    assert (
        as_dict(find_leaks(docs, benchmark), "doc_key", "item_id", "coverage")
        == expected
    )
    assert [(n, n) in expected for n in range(5)] == [True] * 4 + [False]
    assert 30 < len(expected) < 100


def test_shared_instruction_is_not_flagged_as_leak(spark):
    rng = Random(2)
    instruction = prose(rng, 30)
    questions = [prose(rng, 10) for _ in range(40)]
    items = [(n, f"{instruction} {question}") for n, question in enumerate(questions)]
    docs = documents(spark, enumerate([instruction, items[7][1], questions[9]]))
    leaks = find_leaks(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert collect_tuples(leaks, "doc_key", "item_id", "coverage") == [
        (1, 7, 1),
        (2, 9, 0.25),
    ]


def test_preserves_columns_and_duplicates_of_clean_rows(docs, benchmark):
    leak_predicate = "coalesce(doc_id IN (1, 2, 3, 4, 5, 10) OR doc_id = 11 AND text LIKE 'On%', false)"
    assert collect_tuples(drop_contaminated(docs, benchmark)) == collect_tuples(
        docs.where(f"NOT {leak_predicate}")
    )


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_sample_contamination_is_bounded_by_ngram_overlap(
    spark, medium_dir, sample_result
):
    def find_overlapping_docs(ngram_size: int) -> set[int]:
        def extract_ngrams(text: str | None) -> set[tuple]:
            tokens = re.findall(r"\w+", (text or "").lower())
            return set(zip(*(tokens[start:] for start in range(ngram_size))))

        benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in items))
        return {
            doc_id for doc_id, text in rows if extract_ngrams(text) & benchmark_ngrams
        }

    rows = collect_tuples(queries.read_table(spark, medium_dir), "doc_id", "text")
    items = collect_tuples(queries.read_table(spark, medium_dir, "benchmark"), "text")
    flags = as_dict(
        sample_result(queries.benchmark_contamination), "doc_id", "contaminated"
    )
    assert (
        set()
        < find_overlapping_docs(15)
        <= {doc_id for doc_id in flags if flags[doc_id]}
        <= find_overlapping_docs(8)
    )
