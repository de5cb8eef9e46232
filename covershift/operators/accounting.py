"""Reconciliation checks for all rows and pixels, even those excluded from matrices and totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import coalesce_zero, pixels_to_acres, sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.functions.years import expected_rasters, is_expected_raster
from covershift.operators.legend import Legend, is_change
from covershift.operators.matrix import transition_cells
from covershift.operators.skew import balanced_join, hint_hash_join, task_count
from covershift.operators.transitions import code_totals
from covershift.schemas import DELIVERY_KEYS, CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.session import materialize

COPIES_PER_CHUNK = 100_000
# Deliveries with more rows than this are treated as skewed and split across tasks.
CROWDED_ROWS = 10_000


def find_unapproved_deliveries(
    rows: DataFrame, years: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return deliveries with an unapproved county, period or tile, with the reason in ``fault``."""
    fault = (
        F.when(F.col("known_county").isNull(), "unknown_unit")
        .when(~is_expected_raster(), "unexpected_period")
        .when(F.col("known_tile").isNull(), "unknown_tile")
    )
    counties = years.withColumn("known_county", F.lit(True))
    return (
        balanced_join(
            rows.select(*DELIVERY_KEYS).distinct(),
            counties,
            ["unit_id"],
            ["tile_id"],
            "left",
        )
        .join(
            tiles.withColumn("known_tile", F.lit(True)), ["tile_id", "unit_id"], "left"
        )
        .select(*DELIVERY_KEYS, fault.alias("fault"))
        .where(F.col("fault").isNotNull())
    )


def _deduplicate_rows(
    rows: DataFrame, row_counts: DataFrame, unapproved: DataFrame
) -> DataFrame:
    """Deduplicate rows, adding ``count`` and ``fault``. ``row_counts`` holds rows per delivery."""
    n_rows, max_rows = row_counts.agg(
        sum_or_zero("count"), coalesce_zero(F.max("count"))
    ).first()

    def deduplicate_by_delivery(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(
            task_count(rows.sparkSession, n_rows), *DELIVERY_KEYS
        )
        return (
            partitioned.groupBy(*rows.columns)
            .count()
            .join(hint_hash_join(unapproved), DELIVERY_KEYS, "left")
        )

    if max_rows <= CROWDED_ROWS:
        return deduplicate_by_delivery(rows)
    skewed_keys = row_counts.where(F.col("count") > CROWDED_ROWS).select(*DELIVERY_KEYS)
    skewed_keys = materialize(skewed_keys.join(unapproved, DELIVERY_KEYS, "left"))
    unskewed = balanced_join(
        rows, skewed_keys, DELIVERY_KEYS, rows.columns, "left_anti"
    )
    skewed = balanced_join(rows, skewed_keys, DELIVERY_KEYS, rows.columns)
    return deduplicate_by_delivery(unskewed).unionByName(
        skewed.groupBy(*rows.columns, "fault").count()
    )


def validate_rows(
    rows: DataFrame, years: DataFrame, tiles: DataFrame, legend: Legend
) -> DataFrame:
    """Return each distinct attribute row with its first matching ``status`` and its ``copies``.

    A row's duplicates are counted in one additional row with status ``repeat``, so ``copies`` sums
    to the input row count and many duplicates cost no more than one.

    Rows are partitioned by delivery because co-located rows compress much better, both in the
    shuffle and in storage. Only skewed deliveries are pre-aggregated and partitioned by full row.
    """
    status = (
        F.when(F.col("code").isNull(), "null_code")
        .when(F.col("pixel_count").isNull(), "null_count")
        .when(F.col("label").isNull(), "unknown_code")
        .otherwise(F.coalesce("fault", F.lit("ok")))
    )
    status_counts = F.array(
        make_struct(status=status, copies=1),
        make_struct(status="repeat", copies=F.col("count") - 1),
    )
    row_counts = materialize(rows.groupBy(*DELIVERY_KEYS).count())
    unapproved = materialize(find_unapproved_deliveries(row_counts, years, tiles))
    return (
        _deduplicate_rows(rows, row_counts, unapproved)
        .join(legend.labels, "code", "left")
        .select(*rows.columns, F.inline(status_counts))
        .where(F.col("copies") > 0)
    )


def explode_copies(validated: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting heavily duplicated rows across tasks."""
    copies = F.col("copies")
    columns = validated.drop("copies").columns
    n_partitions = int(validated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_chunks = (
        validated.where(copies > COPIES_PER_CHUNK)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(n_partitions, *columns, "first")
        .select(
            *columns,
            F.least(copies - F.col("first"), F.lit(COPIES_PER_CHUNK)).alias("copies"),
        )
    )
    chunks = validated.where(copies <= COPIES_PER_CHUNK).unionByName(skewed_chunks)
    return chunks.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(
        *columns
    )


def validation_summary(rows: DataFrame) -> DataFrame:
    """Aggregate attribute rows into ``n_rows`` and ``pixels`` per raster and ``status``."""
    return rows.groupBy(*RASTER_KEYS, "status").agg(
        F.count("*").alias("n_rows"), sum_or_zero("pixel_count").alias("pixels")
    )


def area_accounting(rows: DataFrame, legend: Legend) -> DataFrame:
    """Split each raster's pixels into unknown, outside the classes, unchanged and changed."""
    kind = (
        F.when(F.col("label").isNull(), "unknown")
        .when(F.col("from_ord").isNull(), "outside")
        .when(is_change(), "changed")
        .otherwise("unchanged")
    )
    kinds = ("unknown", "outside", "unchanged", "changed")
    dropped_pixels = F.col("unknown_pixels") + F.col("outside_pixels")
    return (
        rows.join(legend.labels.select("code", "label"), "code", "left")
        .join(legend.codes, "code", "left")
        .withColumn("kind", kind)
        .groupBy(*RASTER_KEYS)
        .agg(
            *[
                sum_or_zero("pixel_count", F.col("kind") == k).alias(f"{k}_pixels")
                for k in kinds
            ],
            sum_or_zero("pixel_count").alias("total_pixels"),
        )
        .withColumn("dropped_share", F.try_divide(dropped_pixels, "total_pixels"))
    )


def unusable_codes(rows: DataFrame, legend: Legend) -> DataFrame:
    """Return codes in the data that the legend cannot map, with the reason and usage counts."""
    reason = (
        F.when(F.col("listed").isNull(), "not_in_lookup")
        .when(F.col("label").isNull(), "no_label")
        .otherwise("class_not_configured")
    )
    top_unit = F.min(F.struct((-F.col("pixels")).alias("order"), "unit_id"))
    return (
        rows.where(F.col("code").isNotNull())
        .join(legend.codes, "code", "left_anti")
        .groupBy("edition", "code", "unit_id")
        .agg(F.count("*").alias("n_rows"), sum_or_zero("pixel_count").alias("pixels"))
        .groupBy("edition", "code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_units"),
            F.sum("pixels").alias("pixels"),
            top_unit["unit_id"].alias("top_unit"),
        )
        .join(
            legend.labels.select("code", "label", F.lit(True).alias("listed")),
            "code",
            "left",
        )
        .withColumn("reason", reason)
        .select(
            "edition",
            "code",
            "reason",
            "label",
            "n_rows",
            "n_units",
            "pixels",
            "top_unit",
        )
    )


def shared_label_gap(
    rows: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compute the area understated in each matrix cell by averaging codes instead of summing."""
    codes = legend.change_codes
    shared_pairs = codes.groupBy(*CLASS_PAIR_KEYS).count().where(F.col("count") > 1)
    shared_codes = legend.for_join(
        shared_pairs.join(codes, CLASS_PAIR_KEYS).select("code")
    )
    sum_acres = pixels_to_acres(F.col("pixels"), pixel_area_m2)
    mean_acres = sum_acres / F.col("n_codes")
    return (
        transition_cells(code_totals(rows.join(shared_codes, "code")), legend)
        .where(F.col("n_codes") > 1)
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "n_codes",
            sum_acres.alias("sum_acres"),
            mean_acres.alias("mean_acres"),
            (sum_acres - mean_acres).alias("gap_acres"),
        )
    )


def expected_deliveries(tiles: DataFrame, years: DataFrame) -> DataFrame:
    """Return one row per tile and expected raster of its county, with the tile's ``area_m2``."""
    return balanced_join(tiles, years, ["unit_id"], spread_by=["tile_id"]).select(
        "tile_id", "unit_id", F.inline(expected_rasters()), "area_m2"
    )


def tile_coverage(
    rows: DataFrame,
    tiles: DataFrame,
    years: DataFrame,
    tolerance_percent: float = 1,
    pixel_area_m2: float = 1.0,
) -> DataFrame:
    """Return deliveries that are missing, unexpected, or do not match the tile's measured area."""
    delivered = rows.groupBy(*DELIVERY_KEYS).agg(
        sum_or_zero("pixel_count").alias("pixels")
    )
    covered_area = F.col("pixels") * pixel_area_m2
    tile_area = F.col("area_m2")
    problem = (
        F.when(covered_area.isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(tile_area.isNull(), "no_area")
        .when(100 * covered_area < (100 - tolerance_percent) * tile_area, "short")
        .when(100 * covered_area > (100 + tolerance_percent) * tile_area, "excess")
    )
    return (
        expected_deliveries(tiles, years)
        .withColumn("expected", F.lit(True))
        .join(delivered, DELIVERY_KEYS, "full")
        .select(*DELIVERY_KEYS, problem.alias("problem"), "pixels", "area_m2")
        .where(F.col("problem").isNotNull())
    )


def reconcile(
    records: DataFrame, rows: DataFrame, tolerance_percent: float = 5
) -> DataFrame:
    """Reconcile each raster file's ``records`` against the sum of its tiles, per code."""
    pixels = F.when(F.col("code").isNotNull(), F.col("pixel_count"))
    file_side = records.select(
        *RASTER_KEYS, "code", coalesce_zero(pixels).alias("file")
    )
    tile_side = rows.select(*RASTER_KEYS, "code", coalesce_zero(pixels).alias("tile"))
    file_pixels = coalesce_zero("file")
    tile_pixels = coalesce_zero("tile")
    status = (
        F.when(F.col("tile").isNull(), "file_only")
        .when(F.col("file").isNull(), "tiles_only")
        .when(100 * F.col("gap_pixels") > tolerance_percent * tile_pixels, "differs")
        .otherwise("agrees")
    )
    sums = [F.sum(side).alias(side) for side in ("file", "tile")]
    return (
        file_side.unionByName(tile_side, allowMissingColumns=True)
        .groupBy(*RASTER_KEYS, "code")
        .agg(*sums)
        .groupBy(*RASTER_KEYS)
        .agg(
            *sums,
            F.sum(F.abs(file_pixels - tile_pixels)).alias("gap_pixels"),
            F.count_if((file_pixels > 0) != (tile_pixels > 0)).alias("n_codes_apart"),
        )
        .select(
            *RASTER_KEYS,
            file_pixels.alias("file_pixels"),
            tile_pixels.alias("tile_pixels"),
            "gap_pixels",
            "n_codes_apart",
            status.alias("status"),
        )
    )


def lookup_drift(
    incoming: DataFrame, rows: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Return the codes added, removed or relabelled per ``read_lookup`` file, with their area."""
    approved = legend.labels.select(
        "code", F.col("label").alias("approved_label"), F.lit(True).alias("listed")
    )
    incoming = (
        incoming.where(F.col("status") == "ok")
        .select("file_path", "code", F.col("label").alias("sent_label"))
        .join(approved, "code", "left")
    )
    same_label = F.col("sent_label").eqNullSafe(F.col("approved_label"))
    kind = F.when(F.col("listed").isNull(), "added").when(~same_label, "relabelled")
    approved_codes = approved.agg(F.collect_list("code")).scalar()
    removed = (
        incoming.groupBy("file_path")
        .agg(F.collect_list(F.when(F.col("listed"), F.col("code"))).alias("kept"))
        .select(
            "file_path", F.array_except(approved_codes, F.col("kept")).alias("codes")
        )
        .select(
            "file_path",
            F.explode("codes").alias("code"),
            F.lit("removed").alias("kind"),
        )
        .join(approved, "code")
    )
    usage = rows.groupBy("code").agg(
        F.count_distinct("unit_id").alias("n_units"),
        F.sum("pixel_count").alias("pixels"),
    )
    drift = (
        incoming.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .unionByName(removed, allowMissingColumns=True)
    )
    return balanced_join(
        drift, materialize(usage), ["code"], ["file_path"], "left"
    ).select(
        "file_path",
        "code",
        "kind",
        "approved_label",
        "sent_label",
        coalesce_zero("n_units").alias("n_units"),
        pixels_to_acres(coalesce_zero("pixels"), pixel_area_m2).alias("acres"),
    )
