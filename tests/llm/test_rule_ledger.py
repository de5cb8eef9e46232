"""Tests for text measures, verdicts and ablations against reference code. Junk text is synthetic."""

import re
from collections import Counter
from dataclasses import replace
from random import Random

import duckdb
import pytest

from covershift.llm import queries
from covershift.llm.rule_ledger import (
    BASE_POLICY,
    PROSE_POLICY,
    Ledger,
    Policy,
    write_ledger,
)
from covershift.llm.text_measures import MEASURES, TEXT_MEASURES_SQL
from tests.builders import as_dict, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, random_words

RANDOM = Random(0)
# doc_id -> (text, failed rules, rule that decides the rejection)
CASES = {
    0: (prose(RANDOM, 50), "", None),
    1: (prose(RANDOM, 49), "too_few_words", "too_few_words"),
    2: (f"{prose(RANDOM, 40)} " * 2, "repeated_windows", "repeated_windows"),
    3: ("# ".join(random_words(RANDOM, 60)), "many_symbols", "many_symbols"),
    4: (
        " ||| ".join(random_words(RANDOM, 60)),
        "many_symbols,few_letters,one_word_dominates",
        None,
    ),
    5: (prose(RANDOM, 60).upper(), "mostly_capitals", "mostly_capitals"),
    6: ("1234 ".join(random_words(RANDOM, 60)), "many_digits", None),
    7: (
        "12345678 ".join(random_words(RANDOM, 60)),
        "odd_word_length,many_digits",
        "odd_word_length",
    ),
    8: ("\nmore\n".join(prose(RANDOM, 9) for _ in range(9)), "repeated_lines", None),
    9: (" and ".join(random_words(RANDOM, 60)), "one_word_dominates", None),
}


def reference_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(re.findall("[0-9]", text)),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.isupper, words)),
        max(Counter(words).values(), default=0),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        len(lines) - len(set(lines)),
        sum(map(len, lines)),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    )


def reference_passes_policy(failed: set[str], policy: Policy) -> bool:
    return (
        failed.isdisjoint(policy.strict)
        and len(failed & {*policy.lenient}) <= policy.tolerance
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    fragments = [
        "a",
        "a",
        "B",
        "É",
        "7",
        "#",
        "🙂",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
    ]
    fuzz_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(99))))
        for n in range(100, 700)
    ]
    return (
        [(doc_id, case[0]) for doc_id, case in CASES.items()]
        + fuzz_rows
        + edge_case_rows()
    )


@pytest.fixture(scope="module")
def ledger(spark, rows, tmp_path_factory) -> Ledger:
    ledger_dir = f"{tmp_path_factory.mktemp('rules')}/ledger"
    write_ledger(documents(spark, rows), ledger_dir)
    return Ledger(spark, ledger_dir)


def test_measures_match_reference(ledger, rows):
    expected = Counter((doc_id, *reference_measures(text)) for doc_id, text in rows)
    assert Counter(collect_tuples(ledger.entries, "doc_id", *MEASURES)) == expected


def test_each_rule_flags_expected_documents(ledger):
    verdicts_df = ledger.verdicts(PROSE_POLICY).where("doc_id < 100")
    assert collect_tuples(
        verdicts_df, "doc_id", "failed_rules", "deciding_rule", "kept"
    ) == [(doc_id, *case[1:], doc_id in (0, 6, 8, 9)) for doc_id, case in CASES.items()]


@pytest.mark.parametrize(
    "policy", [BASE_POLICY, PROSE_POLICY, replace(PROSE_POLICY, strict=[])]
)
def test_ablations_match_refiltering_without_each_rule(ledger, policy):
    verdict_rows = collect_tuples(
        ledger.verdicts(policy), "failed_rules", "n_words", "kept"
    )
    entries = [
        (set(failed.split(",")) - {""}, n_words, kept)
        for failed, n_words, kept in verdict_rows
    ]
    assert all(
        kept == reference_passes_policy(failed, policy) for failed, _, kept in entries
    )
    expected = []
    for rule in sorted(ledger.rules):
        failures = [failed for failed, _, _ in entries if rule in failed]
        recovered_word_counts = [
            n
            for failed, n, kept in entries
            if reference_passes_policy(failed - {rule}, policy) > kept
        ]
        expected.append(
            (
                rule,
                len(failures),
                failures.count({rule}),
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
        )
    assert collect_tuples(ledger.ablations(policy)) == expected
    expected_changes = Counter(
        (reference_passes_policy(failed, BASE_POLICY), kept)
        for failed, _, kept in entries
    )
    changes_df = ledger.changes(BASE_POLICY, policy)
    assert as_dict(changes_df, "kept_before", "kept_now", "n_docs") == expected_changes


def test_select_preserves_columns_and_duplicate_rows(spark, ledger, rows):
    docs_df = documents(spark, rows)
    selected_df = ledger.select(docs_df, PROSE_POLICY)
    assert selected_df.columns == docs_df.columns
    assert [n for (n,) in collect_tuples(selected_df, "doc_id")] == [
        None,
        0,
        6,
        8,
        9,
        9004,
        9050,
        9050,
        9050,
    ]


def test_ledger_applies_custom_rules_and_rejects_unknown_rules(spark, tmp_path):
    rules = {f"over_{n}": f"n_words > {n}" for n in range(62, 0, -1)} | {
        "any": "n_words > 0"
    }
    ledger = write_ledger(
        documents(spark, [(1, "a b"), (2, None)]), f"{tmp_path}/ledger", rules
    )
    verdicts_df = ledger.verdicts(Policy("next", ["any"]))
    assert collect_tuples(verdicts_df, "doc_id", "failed_rules", "kept", "policy") == [
        (1, "over_1,any", False, "next"),
        (2, "", True, "next"),
    ]
    with pytest.raises(ValueError, match="no rule repeated_windows, too_few_words"):
        ledger.verdicts(BASE_POLICY)


def test_sample_document_verdicts_agree_with_duckdb_and_labels(
    spark, medium_dir, sample_result
):
    verdicts_df = sample_result(queries.rule_verdicts)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(TEXT_MEASURES_SQL).to_arrow_table()
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    base_failed_sql = "n_words < 50 OR 2 * n_repeat_words > n_words"
    assert verdicts_df.where(
        f"base_failed <> ({base_failed_sql}) OR base_failed AND kept"
    ).isEmpty()
    labelled_df = verdicts_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    by_quality = (
        labelled_df.where("NOT base_failed")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    (_, bad_pass_rate), (_, good_pass_rate) = collect_tuples(by_quality.avg("kept"))
    assert bad_pass_rate < 0.1 and good_pass_rate > 0.98
