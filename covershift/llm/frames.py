"""DataFrame helpers shared by the corpus operators. Only built-in Spark functions are used."""

import itertools
import operator
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covershift.operators.skew import is_small, salted_join, with_running_aggregate
from covershift.session import materialize, temporary_folder

Stage = Callable[[DataFrame], DataFrame]

DOC_KEY_COLUMNS = ["doc_key", "text_key"]
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 10_000
MIN_SLICE_ROWS = 256

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users = Counter()


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def key_columns(*extra_columns: str) -> list[Column]:
    """Build ``DOC_KEY_COLUMNS``, which identify a document even with a null or duplicate id.

    Neither column is ever null. Keys sort by ``doc_id``, nulls last, and rows share a key only if
    they match on ``doc_id``, ``text`` and ``extra_columns``.
    """
    doc_id = F.col("doc_id").cast("bigint")
    null_flags = [F.isnull(name) for name in ("text", *extra_columns)]
    digest = F.shiftrightunsigned(F.xxhash64(*null_flags, "text", *extra_columns), 1)
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_key"),
        # The sign bit makes a null id sort after the maximum id.
        digest.bitwiseXOR(-doc_id.isNotNull().cast("bigint")).alias("text_key"),
    ]


def pack_rows_with_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and pack the input in a ``row`` struct to avoid name clashes."""
    return docs.select(*key_columns(*extra_columns), F.struct("*").alias("row"))


def storage_order_columns(rows: DataFrame) -> list[Column]:
    """Return columns that sort ``rows`` in file order, falling back to partition order.

    Spark reads files by size, so a sorted table loses its order without an explicit sort.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return [
        F.length(metadata["file_path"]),
        metadata["file_path"],
        metadata["row_index"],
    ]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes in this block, unless the session configures it.

    The setting is session-wide, so it is reference counted and unset by the last thread to exit.
    """
    with _cleanup_lock:
        owns_conf = (
            _cleanup_users[spark] or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _cleanup_users[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_conf:
                _cleanup_users[spark] -= 1
                if not _cleanup_users[spark]:
                    del _cleanup_users[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that truncates lineage by writing a staging table to the shared folder.

    The tables are deleted on exit, so results must be materialized inside the block.
    """
    table_ids = itertools.count()
    with temporary_folder(spark) as folder:
        yield lambda df: write_and_reload(df, f"{folder}/{next(table_ids)}")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, using a range sort."""
    summed = with_running_aggregate(
        df,
        name,
        value,
        keys=group_keys,
        order=order,
        aggregate=F.sum,
        combine=operator.add,
    )
    return summed.withColumn(name, F.col(name) - value)


def with_prefix_sums(
    summary: DataFrame, order: Sequence[str], **values: Column
) -> DataFrame:
    """Apply ``with_prefix_sum`` to each of ``values``, avoiding the shuffles for small tables."""
    if is_small(summary):
        window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prefix_sums = {
            name: F.sum(value).over(window) - value for name, value in values.items()
        }
        return summary.coalesce(1).withColumns(prefix_sums)
    for name, value in values.items():
        summary = with_prefix_sum(summary, name, value, order)
    return summary


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a materialized ``lookup_df`` of any row width to ``rows`` that may be skewed on ``key``.

    The lookup table is broadcast if its measured size is at most ``MAX_BROADCAST_BYTES``.
    Otherwise the join is salted by the ``spread`` columns.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, [key], spread, how)


def _compute_salt_counts(key_counts: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the salt count (``_slices``) of keys that need several, given ``n_rows`` in total."""
    rows_per_salt = max(n_rows // MAX_HOT_KEYS, MIN_SLICE_ROWS)
    salt_counts = key_counts.select(
        key, F.ceil(F.col("_rows") / rows_per_salt).alias("_slices")
    )
    return F.broadcast(salt_counts.where(F.col("_slices") > 1))


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` values in the staged ``rows`` that need salting, for use with ``fetch``.

    Salt buckets are sized so that there are at most ``MAX_HOT_KEYS`` hot keys.
    """
    return _compute_salt_counts(
        rows.groupBy(key).agg(F.count("*").alias("_rows")), key, rows.count()
    )


def fetch(
    rows: DataFrame, payloads: DataFrame, hot: DataFrame, spread: Sequence[str]
) -> DataFrame:
    """Join wide ``payloads`` to ``rows``, salting and replicating only the ``hot`` keys."""
    key = hot.columns[0]
    n_salts = F.coalesce("_slices", F.lit(1))
    salted = rows.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = payloads.join(hot, key, "left").withColumn("_salt", all_salts)
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_slices")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread: Sequence[str],
    aggs: Sequence[Column],
    having: Column,
) -> DataFrame:
    """Add the group aggregates ``aggs`` to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this salts each group in proportion to its size: one bucket for a
    typical group, and thousands for a group with a third of all rows. ``rows`` is read twice.
    """
    groups = materialize(
        rows.groupBy(key).agg(*aggs, F.count("*").alias("_rows")).where(having)
    )
    hot = _compute_salt_counts(groups, key, groups.agg(F.sum("_rows")).first()[0] or 0)
    return fetch(rows, groups.drop("_rows"), hot, spread)
