"""Mixing sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its documents, shuffled anew for each epoch. A document's virtual finish
time is the words that its source has sent up to and including it, divided by the source's weight.
All queues are merged by a range sort on that time and cut off at the budget. A source that runs
dry just stops sending, which leaves its share to the others by their weights, and every prefix of
the mix has the wanted proportions too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.text import quoted_name
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    skew_safe_join,
    key_columns,
    pack_rows_with_key,
    get_shuffle_partitions,
    sanitize_text,
    with_prefix_sum,
    with_prefix_sums,
)
from covershift.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``turns`` has a row
    for each time a document is taken, with its ``epoch`` and its ``position`` in words.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    turns: DataFrame

    def account(self) -> DataFrame:
        """For every input row, its ``size``, its source's figures and the words ``taken``."""
        taken = self.turns.groupBy("row_no").agg(F.sum("size").alias("taken"))
        rows = self.sizes.join(taken, "row_no", "left").fillna(0, ["taken"])
        return skew_safe_join(rows, self.sources, "queue", ["row_no"]).select(
            "doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """The input rows in the order of the mix, each as often as it is taken.

        Of rows that agree in id, text and source, one stands for all. All columns stay, whatever
        their names, except that ``position_column`` takes the place of one that is so named.
        """
        rows = pack_rows_with_key(self.docs, "source").dropDuplicates(DOC_KEY_COLUMNS)
        # Positions count words, so they cut the mix into even ranges without a sample.
        n_ranges = get_shuffle_partitions(rows)
        last = self.turns.agg(F.max("position")).first()[0] or 0
        own_range = F.floor(F.col("position") / (last + 1) * n_ranges).cast("int")
        mixed = rows.join(
            self.turns.select(*DOC_KEY_COLUMNS, "position"), DOC_KEY_COLUMNS
        )
        mixed = mixed.repartitionById(n_ranges, own_range).sortWithinPartitions(
            "position"
        )
        if position_column:
            name = quoted_name(position_column)
            mixed = mixed.withColumn(
                "row", F.col("row").withField(name, F.col("position"))
            )
        return mixed.select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        by_name = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(F.col("queue.unnamed"), float(weights.get(None, 0))).otherwise(
            F.coalesce(F.try_element_at(by_name, F.col("queue.source")), F.lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = with_prefix_sums(sources, ["queue"], rank=F.lit(1))
    cycle = F.lit([float(weight) for weight in weights])
    weight = F.get(cycle, (F.col("rank") % len(weights)).cast("int"))
    return ranked.withColumn("weight", weight).drop("rank")


def _compute_virtual_end_time(
    sources: DataFrame, supply: Column, budget: float
) -> float:
    """The virtual time at which the budget is spent, if words flowed one by one.

    With the sources in the order in which they run dry, each gives the time that would follow if
    just those before it had run dry. The true time is the latest of these.
    """
    weight = F.col("weight")
    sending = sources.where(weight > 0).withColumn("dry_at", supply / weight)
    all_weight = sending.agg(F.sum(weight)).first()[0] or 0.0
    spent = with_prefix_sums(sending, ["dry_at", "queue"], words=supply, weights=weight)
    time = (budget - F.col("words")) / F.greatest(all_weight - F.col("weights"), weight)
    return spent.agg(F.max(time)).first()[0] or 0.0


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times all words, taking no row over ``max_epochs`` times.

    ``weights`` maps sources to weights, those not named getting none, or is a sequence that is
    dealt out again and again to the sources in code point order. A null source is a source of its
    own, and comes last. Only documents that begin before their source's target is reached join the
    queue, so each source ends within one of its documents of its target.

    Words are runs of anything but ASCII white space; a null text has none, and texts without words
    are never taken. A text of any length is taken whole, or not at all if that passes the budget.
    Repeated rows and rows with null or repeated ids are documents like any other.
    Ties in time go by source. The same rows and ``seed`` give the same mix however they are
    partitioned, and an empty table gives an empty mix.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and an epoch"
        )
    source = F.col("source").cast("string")
    sizes = materialize(
        docs.select(
            "doc_id",
            *key_columns("source"),
            F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
                "queue"
            ),
            F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    size = F.col("size")
    supply = max_epochs * F.col("source_size")
    sources = sizes.groupBy("queue").agg(F.sum(size).alias("source_size"))
    sources = materialize(_with_weights(sources, weights))
    budget = float(budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    target = F.least(
        supply.cast("double"),
        F.col("weight") * _compute_virtual_end_time(sources, supply, budget),
    )
    sources = sources.withColumn("target", target)

    shuffled = (
        sizes.where(size > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOC_KEY_COLUMNS))
    )
    queues = with_prefix_sum(
        shuffled, "sent", size, ["epoch", "draw", *DOC_KEY_COLUMNS, "row_no"], ["queue"]
    )
    timed = (
        skew_safe_join(queues, sources, "queue", ["row_no"])
        .where(F.col("sent") < F.col("target"))
        .withColumn("finish", (F.col("sent") + size) / F.col("weight"))
        .select(
            "doc_id", *DOC_KEY_COLUMNS, "row_no", "queue", "size", "epoch", "finish"
        )
    )
    merged = with_prefix_sum(timed, "position", size, ["finish", "queue"])
    return MixPlan(
        docs, sizes, sources, merged.where(F.col("position") + size <= budget)
    )
