"""Evaluate quality rules once and store a ledger of failure bitmasks and text metrics.

Scanning text is the expensive part of rule filtering, while the choice of rules to enforce is what
changes. The ledger therefore stores a bitmask of failed rules for each document, and a policy is a
pair of masks over those bits. Applying a policy, comparing two versions or measuring the effect of
disabling a rule only needs bitwise operations on the ledger and never rescans the text.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_rows_with_key,
    sanitize_text,
)
from covershift.llm.text_measures import measure_texts

MAX_RULES = 63

# Each rule is a SQL predicate on ``text_measures.MEASURES`` that holds when a document fails. Most
# thresholds come from Rae et al., "Scaling language models" (2021), appendix A.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines OR 100 * dup_line_chars > 20 * line_chars",
}


@dataclass(frozen=True)
class Policy:
    """Filter policy allowing no ``strict`` failures and up to ``tolerance`` ``lenient`` ones."""

    version: str
    strict: Sequence[str]
    lenient: Sequence[str] = ()
    tolerance: int = 0


BASE_POLICY = Policy("1", ["too_few_words", "repeated_windows"])
PROSE_POLICY = Policy(
    "2",
    strict=[*BASE_POLICY.strict, "many_symbols", "few_letters", "mostly_capitals"],
    lenient=["odd_word_length", "many_digits", "one_word_dominates", "repeated_lines"],
    tolerance=1,
)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


class Ledger:
    """A table written by ``write_ledger``. Bit ``i`` of ``failures`` maps to ``rules[i]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = spark.read.parquet(folder)
        self.rules: list[str] = self.entries.schema["failures"].metadata["rules"]

    def mask(self, rules: Iterable[str]) -> int:
        """Return the bitmask for ``rules``, raising ``ValueError`` if any is not in the ledger."""
        if unknown := set(rules).difference(self.rules):
            raise ValueError(f"The ledger has no rule {', '.join(sorted(unknown))}")
        return sum(1 << self.rules.index(rule) for rule in set(rules))

    def keeps(self, policy: Policy, waived: Column | None = None) -> Column:
        """Return whether a row passes ``policy``, ignoring the rule at index ``waived`` if set."""
        failures = F.col("failures")
        if waived is not None:
            failures = failures.bitwiseAND(F.bitwise_not(_bit_mask(waived)))
        n_lenient_failures = F.bit_count(failures.bitwiseAND(self.mask(policy.lenient)))
        passes_strict = failures.bitwiseAND(self.mask(policy.strict)) == 0
        return passes_strict & (n_lenient_failures <= policy.tolerance)

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return the entries with ``kept``, the ``policy`` version and the ``failed_rules`` names.

        ``deciding_rule`` is the first rule that, if disabled, would let a rejected document pass.
        """
        is_kept = self.keeps(policy)
        failed_rules = F.filter(
            self._names, lambda _, bit: F.bit_get("failures", bit) == 1
        )
        deciding_rules = F.filter(
            self._names, lambda _, bit: self.keeps(policy, waived=bit)
        )
        return self.entries.withColumns(
            {
                "kept": is_kept,
                "policy": F.lit(policy.version),
                "failed_rules": F.array_join(failed_rules, ","),
                "deciding_rule": F.when(~is_kept, F.get(deciding_rules, 0)),
            }
        )

    def ablations(self, policy: Policy) -> DataFrame:
        """Measure the effect of removing each ``rule`` from ``policy``.

        ``n_failing`` counts documents that fail the rule and ``n_failing_alone`` those that fail no
        other. ``n_regained`` and ``words_regained`` count the documents and words that would be
        recovered. An empty ledger gives no rows.
        """
        bit = F.col("bit")
        is_regained = self.keeps(policy, waived=bit) & ~self.keeps(policy)
        return (
            self._patterns.select("*", F.posexplode(self._names).alias("bit", "rule"))
            .groupBy("rule")
            .agg(
                sum_or_zero("n_docs", F.bit_get("failures", bit) == 1).alias(
                    "n_failing"
                ),
                sum_or_zero("n_docs", F.col("failures") == _bit_mask(bit)).alias(
                    "n_failing_alone"
                ),
                sum_or_zero("n_docs", is_regained).alias("n_regained"),
                sum_or_zero("n_words", is_regained).alias("words_regained"),
            )
        )

    def changes(self, old_policy: Policy, new_policy: Policy) -> DataFrame:
        """Compare policies: sum ``n_docs`` and ``n_words`` by ``kept_before`` and ``kept_now``."""
        kept_flags = self.keeps(old_policy).alias("kept_before"), self.keeps(
            new_policy
        ).alias("kept_now")
        sums = [F.sum(name).alias(name) for name in ("n_docs", "n_words")]
        return self._patterns.groupBy(*kept_flags).agg(*sums)

    def select(self, docs: DataFrame, policy: Policy) -> DataFrame:
        """Filter ``docs`` to rows that pass ``policy``, preserving all columns and duplicates.

        Rows whose id or text has changed since the ledger was written are excluded.
        """
        passing_keys = (
            self.entries.where(self.keeps(policy)).select(*DOC_KEY_COLUMNS).distinct()
        )
        return (
            pack_rows_with_key(docs).join(passing_keys, DOC_KEY_COLUMNS).select("row.*")
        )

    @property
    def _names(self) -> Column:
        return F.lit(self.rules)

    @property
    def _patterns(self) -> DataFrame:
        """Document and word counts for each distinct failure bitmask."""
        return self.entries.groupBy("failures").agg(
            F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )


def write_ledger(
    docs: DataFrame, folder: str, rules: Mapping[str, str] = RULES
) -> Ledger:
    """Compute ``text`` metrics, evaluate all ``rules`` and write the ledger to a new folder.

    Every row gets an entry, including duplicates and rows with a null ``doc_id``. Null text is
    treated as empty, with no words or lines. Text is never truncated. A rule passes if its metric
    is exactly at the threshold or its predicate is null. Other columns are ignored, and an empty
    table gives an empty ledger. Runs in a single scan with no shuffle.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"A ledger holds from 1 to {MAX_RULES} rules")
    bits = [
        F.when(F.expr(predicate), 1 << i).otherwise(0)
        for i, predicate in enumerate(rules.values())
    ]
    failures = sum(bit.cast("bigint") for bit in bits)
    metadata = {"rules": list(rules), "conditions": list(rules.values())}
    metrics = measure_texts(
        docs.select("doc_id", *key_columns(), sanitize_text().alias("text"))
    )
    metrics.select("*", failures.alias("failures", metadata=metadata)).write.parquet(
        folder
    )
    return Ledger(docs.sparkSession, folder)
