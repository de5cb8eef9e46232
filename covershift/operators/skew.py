"""Skew-resistant joins, running aggregates and medians."""

import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covershift.session import materialize

MAX_BROADCAST_ROWS = 500_000
# Sorting or grouping this many narrow rows takes about 100-200 MB of memory.
ROWS_PER_TASK = 1_000_000
SALT_BUCKETS = 4096
_SKETCH_ACCURACY = 10_000


def is_small(frame: DataFrame) -> bool:
    """Return whether a narrow DataFrame has few enough rows to broadcast."""
    return frame.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most ``MAX_BROADCAST_ROWS``.

    The rows fetched for the check become the table, so it is computed only once. A larger table
    is returned as it is and joins by shuffle.
    """
    head = frame.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return frame
    return F.broadcast(frame.sparkSession.createDataFrame(head, frame.schema))


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a narrow DataFrame as the build side of a hash join to avoid sorting the other side."""
    return (
        F.broadcast(lookup_df)
        if is_small(lookup_df)
        else lookup_df.hint("shuffle_hash")
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, and repetitive rows take ten times that in memory.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def salt(*spread_by: str) -> Column:
    """Hash the columns into one of ``SALT_BUCKETS`` salts. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(SALT_BUCKETS)).cast("int")


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys to distribute each key of ``large_df`` across tasks.

    Supports inner joins and all left join types. Each ``lookup_df`` row is replicated only to the
    salts its key uses, so the replicas never outnumber the rows of ``large_df``. ``large_df`` is
    read twice.
    """
    salted = large_df.withColumn("_salt", salt(*spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def balanced_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the row count of ``lookup_df`` allows it, else ``salted_join``."""
    if is_small(lookup_df):
        return large_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(large_df, lookup_df, keys, spread_by, how)


def with_running_aggregate(
    frame: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running ``aggregate`` of ``value`` per key without forcing a key into one task.

    Rows are range-partitioned evenly, and the window runs within each partition. When a key spans
    partitions, ``combine`` merges in the aggregate of the preceding ones. The partitioned data is
    materialized because the range boundaries are sampled.
    """
    partitioned = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias("_part"))
        .select(
            *keys,
            "_slice",
            aggregate(F.col("_part")).over(prefix_window).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local, prefix = F.col("_own"), F.col("_carried")
    return (
        partitioned.withColumn("_own", aggregate(value).over(running_window))
        # At most one row per partition: only its first key can continue from an earlier partition.
        .join(F.broadcast(prefix_aggregates), [*keys, "_slice"], "left").select(
            *frame.columns,
            F.coalesce(combine(local, prefix), local, prefix).alias(output_col),
        )
    )


def with_row_number(
    frame: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, per key or globally. ``order`` must be a total ordering."""
    return with_running_aggregate(
        frame,
        output_col,
        F.lit(1),
        keys=keys,
        order=order,
        aggregate=F.sum,
        combine=operator.add,
    )


def exact_medians(frame: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and count ``n`` of a non-null column for a few large groups.

    Spark's built-in median collects all values of a group in one task. Here a quantile sketch
    first bounds the median. Values outside the bounds are clamped, which preserves the median and
    leaves only a small fraction of each group to sort. ``frame`` is read twice.
    """
    keys, value = list(keys), F.col(column)
    margin = 4 / _SKETCH_ACCURACY
    bounds = frame.groupBy(*keys).agg(
        F.percentile_approx(
            value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ).alias("_ends"),
        F.count("*").alias("n"),
    )
    low, high = F.col("_ends")[0], F.col("_ends")[1]
    # In a small group the upper middle value can be the first one above the upper bound, so all
    # values above that bound share one bucket, represented by their minimum.
    bucket = F.when(value <= high, F.greatest(value, low)).alias("_step")
    histogram = (
        frame.join(broadcast_if_small(bounds), keys)
        .groupBy(*keys, "n", bucket)
        .agg(F.min(F.greatest(value, low)).alias("_value"), F.count("*").alias("_rows"))
        .withColumn(
            "_rank", F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_value"))
        )
    )
    median_low = F.min(F.when(2 * F.col("_rank") >= F.col("n"), F.col("_value")))
    median_high = F.min(F.when(2 * F.col("_rank") > F.col("n"), F.col("_value")))
    return histogram.groupBy(*keys, "n").agg(
        ((median_low + median_high) / 2).alias("median")
    )
