"""Delivery corrections. A fix overwrites its whole delivery; a fix with no entries withdraws it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.functions.arrays import array_sum
from covershift.operators.legend import Legend
from covershift.operators.skew import balanced_join, with_row_number
from covershift.schemas import DELIVERY_KEYS, CLASS_PAIR_KEYS

_MASKS, _MASK_BITS = 4, 64


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix per delivery, breaking ties by highest ``fix_id``. Streaming-safe."""
    fix = F.struct("issued_at", "fix_id", "entries")
    return (
        fixes.groupBy(*DELIVERY_KEYS)
        .agg(F.max_by(fix, F.struct("issued_at", "fix_id")).alias("fix"))
        .select(*DELIVERY_KEYS, "fix.*")
    )


def fixes_to_rows(latest_fixes: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_fixes`` into attribute rows with a ``fix_id``.

    ``made_at`` is the fix's issue time. A withdrawal yields one tombstone row marked ``withdrawn``.
    """
    return latest_fixes.select(
        *DELIVERY_KEYS,
        F.inline_outer("entries"),
        F.col("issued_at").alias("made_at"),
        "fix_id",
        (F.size("entries") == 0).alias("withdrawn"),
    )


def with_default_fix_columns(rows: DataFrame) -> DataFrame:
    """Add default fix columns so original attribute rows match the ``fixes_to_rows`` schema."""
    return rows.withColumns(
        {"fix_id": F.lit(None).cast("bigint"), "withdrawn": F.lit(False)}
    )


def unapplied_fixes(latest_fixes: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the ``latest_fixes`` newer than any applied to their delivery in ``stored_rows``."""
    applied_fixes = (
        stored_rows.where(F.col("fix_id").isNotNull())
        .groupBy(*DELIVERY_KEYS)
        .agg(F.max("made_at").alias("applied_at"), F.max("fix_id").alias("applied_id"))
    )
    issued_at = F.col("issued_at")
    applied_at = F.col("applied_at")
    wins_tiebreak = (issued_at == applied_at) & (F.col("fix_id") > F.col("applied_id"))
    return (
        latest_fixes.join(applied_fixes, DELIVERY_KEYS, "left")
        .where(applied_at.isNull() | (issued_at > applied_at) | wins_tiebreak)
        .select(*latest_fixes.columns)
    )


def merge_fixes(rows: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the attribute rows with all ``fixes`` applied."""
    corrected_rows = (
        fixes_to_rows(get_latest_fixes(fixes))
        .where(~F.col("withdrawn"))
        .select(*rows.columns)
    )
    replaced_keys = fixes.select(*DELIVERY_KEYS).distinct()
    unchanged_rows = balanced_join(
        rows, replaced_keys, DELIVERY_KEYS, rows.columns, "left_anti"
    )
    return unchanged_rows.unionByName(corrected_rows)


def _most_frequent_codes(rows: DataFrame, limit: int) -> DataFrame:
    """Build a broadcast lookup from the top ``limit`` codes to a zero-based index, ``place``."""
    counts = rows.where(F.col("code").isNotNull()).groupBy("code").count()
    codes = [row.code for row in counts.orderBy(F.desc("count"), "code").take(limit)]
    indexed_codes = F.posexplode(F.lit(codes).cast("array<bigint>")).alias(
        "place", "code"
    )
    return F.broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(indexed_codes)
    )


def delivery_summary(stored_rows: DataFrame) -> DataFrame:
    """Summarize each merged delivery's row, code and pixel counts, along with its source fix.

    A distinct count would shuffle nearly every row. Instead, frequent codes are tracked in bitmasks
    that are partially aggregated before the shuffle, and only rare codes need their own rows.
    """
    rows = stored_rows.where(~F.col("withdrawn"))
    bit_index = F.col("place")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % _MASK_BITS)
    masks = [
        F.bit_or(
            F.when(bit_index.between(offset, offset + _MASK_BITS - 1), bit).otherwise(0)
        )
        for offset in range(0, _MASKS * _MASK_BITS, _MASK_BITS)
    ]
    return (
        rows.join(_most_frequent_codes(rows, _MASKS * _MASK_BITS), "code", "left")
        .groupBy(
            *DELIVERY_KEYS,
            "fix_id",
            F.when(bit_index.isNull(), F.col("code")).alias("rare_code"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            sum(map(F.bit_count, masks)).alias("n_common"),
            F.sum("pixel_count").alias("pixels"),
            F.max("made_at").alias("made_at"),
        )
        .groupBy(*DELIVERY_KEYS, "fix_id")
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            (sum_or_zero("n_common") + F.count("rare_code")).alias("n_codes"),
            sum_or_zero("pixels").alias("pixels"),
            F.max("made_at").alias("made_at"),
        )
    )


def fix_outcomes(rows: DataFrame, fixes: DataFrame, legend: Legend) -> DataFrame:
    """Classify flagged transitions in fixed deliveries as ``cleared``, ``new`` or ``remains``."""
    latest_fixes = get_latest_fixes(fixes)
    cell_keys = [*DELIVERY_KEYS, *CLASS_PAIR_KEYS, "severity"]
    before = (
        rows.join(legend.ruled_codes, "code")
        .groupBy(*cell_keys)
        .agg(F.sum("pixel_count").alias("before"))
        .join(latest_fixes.select(*DELIVERY_KEYS, "fix_id"), DELIVERY_KEYS)
    )
    after = fixes_to_rows(latest_fixes).join(legend.ruled_codes, "code")
    present_before = F.col("pixels_before") > 0
    present_after = F.col("pixels_after") > 0
    return (
        before.unionByName(after.withColumnRenamed("pixel_count", "after"), True)
        .groupBy(*DELIVERY_KEYS, *legend.axis.pair_labels(), "fix_id", "severity")
        .agg(
            *[sum_or_zero(name).alias(f"pixels_{name}") for name in ("before", "after")]
        )
        .where(present_before | present_after)
        .withColumn(
            "outcome",
            F.when(~present_after, "cleared")
            .when(~present_before, "new")
            .otherwise("remains"),
        )
    )


def fix_history(rows: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return each fixed delivery's versions, with validity intervals and previous pixel counts."""
    distinct_fixes = fixes.select(
        "fix_id",
        *DELIVERY_KEYS,
        F.col("issued_at").alias("valid_from"),
        (F.size("entries") == 0).alias("withdrawn"),
        array_sum(F.col("entries.pixel_count")).alias("pixels"),
    ).distinct()
    versions = with_row_number(
        distinct_fixes, "version_no", ["valid_from", "fix_id"], keys=DELIVERY_KEYS
    )
    version_no = F.col("version_no")
    version_keys = [*DELIVERY_KEYS, "version_no"]
    originals = rows.groupBy(*DELIVERY_KEYS).agg(
        F.lit(0).alias("version_no"), sum_or_zero("pixel_count").alias("pixels")
    )
    previous_versions = originals.unionByName(
        versions.select(*version_keys, "pixels")
    ).select(
        *DELIVERY_KEYS,
        (version_no + 1).alias("version_no"),
        F.col("pixels").alias("previous_pixels"),
    )
    next_versions = versions.select(
        *DELIVERY_KEYS,
        (version_no - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        versions.join(previous_versions, version_keys, "left")
        .join(next_versions, version_keys, "left")
        .withColumn("version_no", version_no.cast("int"))
        .select(
            "fix_id",
            *version_keys,
            "valid_from",
            "valid_to",
            "withdrawn",
            "pixels",
            "previous_pixels",
        )
    )
