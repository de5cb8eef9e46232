"""The lookup, class and rule tables used to interpret change map codes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.operators.skew import is_small
from covershift.schemas import CLASS_PAIR_KEYS

# Delimiter between the early and late class in a lookup label.
LABEL_SEPARATOR = " to "


def split_labels(lookup: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """Add ``early_class`` and ``late_class``, split at the first separator of ``label``.

    A label with no separator means no change and leaves ``late_class`` null.
    """
    parts = F.split("label", re.escape(separator), 2)
    return lookup.withColumns(
        {"early_class": F.get(parts, 0), "late_class": F.get(parts, 1)}
    )


def fill_unchanged_late_class(transitions: DataFrame) -> DataFrame:
    """Fill a null ``late_class`` (unchanged area) with ``early_class``."""
    return transitions.withColumn("late_class", F.coalesce("late_class", "early_class"))


def class_domain(lookup: DataFrame) -> DataFrame:
    """Derive a class table from the lookup's early classes, ordered by first appearance."""
    return (
        split_labels(lookup.where(F.col("label").isNotNull()))
        .groupBy(F.col("early_class").alias("class_name"))
        .agg(F.min("line_no").alias("ord"))
        .select("ord", "class_name", F.col("class_name").alias("abbrev"))
    )


def is_change() -> Column:
    """Return a predicate that is true when the row's from and to classes differ."""
    return F.col("from_ord") != F.col("to_ord")


@dataclass(frozen=True)
class ClassAxis:
    """The ordered classes along a matrix axis. Positions are one-based."""

    names: tuple[str, ...]
    labels: tuple[str, ...]
    pixel_values: tuple[int, ...]

    @classmethod
    def of(cls, classes: DataFrame) -> "ClassAxis":
        """Build an axis from a table with ``ord``, ``class_name`` and ``abbrev`` columns."""
        rows = sorted(classes.select("ord", "class_name", "abbrev").collect())
        values, names, labels = (
            tuple(row[field] for row in rows) for field in range(3)
        )
        if any(len(set(column)) < len(rows) for column in (values, names, labels)):
            raise ValueError(
                "No two classes may share a position, a name or an abbreviation"
            )
        return cls(names, labels, values)

    def __len__(self) -> int:
        return len(self.names)

    def positions(self) -> Column:
        """Return all positions as an array column."""
        return F.array_remove(F.sequence(F.lit(0), F.lit(len(self))), 0)

    @cached_property
    def _names(self) -> Column:
        return F.lit(list(self.names)).cast("array<string>")

    @cached_property
    def _labels(self) -> Column:
        return F.lit(list(self.labels)).cast("array<string>")

    def position(self, name_col: str) -> Column:
        """Look up the position of the full class name in ``name_col``; null if unknown."""
        return F.nullifzero(F.array_position(self._names, F.col(name_col)).cast("int"))

    def name(self, position_col: str) -> Column:
        """Look up the full class name for the position in ``position_col``."""
        return F.try_element_at(self._names, position_col)

    def label(self, position_col: str, extra_labels: Sequence[str] = ()) -> Column:
        """Look up the abbreviation for ``position_col``; ``extra_labels`` follow the last class."""
        labels = (
            F.concat(self._labels, F.lit(list(extra_labels)))
            if extra_labels
            else self._labels
        )
        return F.try_element_at(labels, position_col)

    @property
    def n_slots(self) -> int:
        """The number of ordered class pairs."""
        return len(self) ** 2

    def slot(
        self, from_ord: Column | None = None, to_ord: Column | None = None
    ) -> Column:
        """Return the zero-based, row-major index of a class pair (by default the current row's)."""
        if from_ord is None or to_ord is None:
            from_ord, to_ord = map(F.col, CLASS_PAIR_KEYS)
        return from_ord * len(self) + to_ord - (len(self) + 1)

    def pair_at(self, slot: Column) -> dict[str, Column]:
        """Convert a ``slot`` index back to ``from_ord`` and ``to_ord``."""
        return {
            "from_ord": (slot / len(self)).cast("int") + 1,
            "to_ord": slot % len(self) + 1,
        }

    def pair_labels(self) -> list[Column]:
        """Return the row's class abbreviations as ``from_class`` and ``to_class`` columns."""
        return [
            self.label("from_ord").alias("from_class"),
            self.label("to_ord").alias("to_class"),
        ]


def resolve_rule_positions(rules: DataFrame, axis: ClassAxis) -> DataFrame:
    """Add ``from_ord`` and ``to_ord`` to each rule; null for classes that are not on the axis."""
    return rules.withColumns(
        {"from_ord": axis.position("from_name"), "to_ord": axis.position("to_name")}
    )


def rule_table(rules: DataFrame, axis: ClassAxis) -> DataFrame:
    """Deduplicate rules, keeping the highest ``rule_no`` per ordered pair of known classes."""
    last_rule_no = F.max("rule_no").over(Window.partitionBy(*CLASS_PAIR_KEYS))
    return (
        resolve_rule_positions(rules, axis)
        .dropna(subset=CLASS_PAIR_KEYS)
        .withColumn("last_no", last_rule_no)
        .where(F.col("rule_no") == F.col("last_no"))
        .select(*CLASS_PAIR_KEYS, "rule_no", "severity", "color_hex")
    )


class Legend:
    """The configuration tables, prepared for joining to attribute rows.

    If ``classes`` is omitted, classes are derived from the lookup and labelled by full name. The
    views are broadcast when ``small`` is true and use a shuffle join otherwise. Leave ``small``
    unset to infer it by counting the tables' rows.
    """

    def __init__(
        self,
        lookup: DataFrame,
        classes: DataFrame | None = None,
        rules: DataFrame | None = None,
        small: bool | None = None,
    ):
        self._lookup = lookup
        self._classes = classes
        self._rules = rules
        tables = [table for table in (lookup, rules) if table is not None]
        self._small = all(map(is_small, tables)) if small is None else small

    def for_join(self, view: DataFrame) -> DataFrame:
        """Mark a view with at most one row per code or rule for broadcast, if small enough."""
        return F.broadcast(view) if self._small else view

    @cached_property
    def axis(self) -> ClassAxis:
        """The ordered classes."""
        return ClassAxis.of(
            class_domain(self._lookup) if self._classes is None else self._classes
        )

    @cached_property
    def labels(self) -> DataFrame:
        """Every lookup ``code`` with its ``label``, ``early_class`` and ``late_class``."""
        return self.for_join(split_labels(self._lookup.select("code", "label")))

    @cached_property
    def codes(self) -> DataFrame:
        """Each ``code`` and its class pair, changed or not, where both classes are on the axis."""
        pair_cols = [
            self.axis.position("early_class").alias("from_ord"),
            self.axis.position("late_class").alias("to_ord"),
        ]
        return (
            fill_unchanged_late_class(self.labels)
            .select("code", *pair_cols)
            .dropna(subset=CLASS_PAIR_KEYS)
        )

    @cached_property
    def change_codes(self) -> DataFrame:
        """The ``codes`` whose from and to classes differ."""
        return self.codes.where(is_change())

    @property
    def listed_rules(self) -> DataFrame:
        """All configured rules, including inactive ones."""
        if self._rules is None:
            raise ValueError("This legend has no transition rules")
        return self._rules

    @cached_property
    def rules(self) -> DataFrame:
        """The active rules, with class pair, ``rule_no``, ``severity`` and ``color_hex``."""
        configured_rules = (
            self.listed_rules.coalesce(1) if self._small else self.listed_rules
        )
        return self.for_join(rule_table(configured_rules, self.axis))

    @cached_property
    def ruled_codes(self) -> DataFrame:
        """The ``change_codes`` that violate a rule, with that rule's ``severity``."""
        matched_codes = self.change_codes.join(self.rules, CLASS_PAIR_KEYS)
        return self.for_join(matched_codes.select("code", *CLASS_PAIR_KEYS, "severity"))

    def unknown_class_rules(self) -> DataFrame:
        """Return the rules that never match because they reference an unknown class."""
        return (
            resolve_rule_positions(self.listed_rules, self.axis)
            .where(F.col("from_ord").isNull() | F.col("to_ord").isNull())
            .drop(*CLASS_PAIR_KEYS)
        )
