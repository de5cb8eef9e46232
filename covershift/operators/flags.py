"""Detect, measure and locate transitions that violate a rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import (
    min_pixels_per_acre,
    e4_to_acres,
    coalesce_zero,
    pixels_to_acres,
    sum_or_zero,
)
from covershift.functions.labels import INVALID, UNLIKELY
from covershift.functions.text import normalize_verdict
from covershift.operators.editions import align_edition_cells
from covershift.operators.legend import Legend, is_change, resolve_rule_positions
from covershift.operators.matrix import change_cells
from covershift.operators.skew import salted_join, with_row_number
from covershift.operators.transitions import code_totals, pair_pixels
from covershift.schemas import (
    DELIVERY_KEYS,
    EDITIONS,
    CLASS_PAIR_KEYS,
    PERIOD_KEYS,
    RASTER_KEYS,
)
from covershift.session import materialize
from covershift.settings import Measures

ONE_ACRE_PIXELS = min_pixels_per_acre()


def filter_cells_by_rules(
    rows: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Return the ``change_cells`` that match a rule, dropping other rows before the shuffle."""
    tables = code_totals(rows.join(legend.ruled_codes, "code", "left_semi"))
    return change_cells(tables, legend, measures)


def flag_transitions(cells: DataFrame, legend: Legend) -> DataFrame:
    """Keep ``change_cells`` with positive area that violate a rule; add ``acres`` and the rule."""
    return (
        cells.where(F.col("acres_e4") > 0)
        .join(legend.rules, CLASS_PAIR_KEYS)
        .withColumn("acres", e4_to_acres(F.col("acres_e4")))
    )


def flagged_transitions(
    rows: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Return each raster's invalid or unlikely transitions with their area and highlight colour."""
    return flag_transitions(
        filter_cells_by_rules(rows, legend, measures), legend
    ).select(*RASTER_KEYS, *legend.axis.pair_labels(), "acres", "severity", "color_hex")


def _area_share(acres_e4_col: str) -> Column:
    return F.try_divide(e4_to_acres(F.col(acres_e4_col)), "total_acres")


def flag_significance(
    cells: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Return unlikely transitions covering at least ``min_share`` of their raster's mapped area."""
    total_pixels = F.sum("pixels").over(Window.partitionBy(*RASTER_KEYS))
    total_acres = pixels_to_acres(total_pixels, measures.pixel_area_m2)
    return (
        flag_transitions(cells.withColumn("total_acres", total_acres), legend)
        .withColumn("area_share", _area_share("acres_e4"))
        .where(
            (F.col("severity") == UNLIKELY)
            & (F.col("area_share") >= measures.min_share)
        )
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "acres",
            "total_acres",
            "area_share",
        )
    )


def review_queue(
    cells: DataFrame,
    legend: Legend,
    measures: Measures = Measures(),
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Rank all counties by their new edition's invalid area, unlikely flags and differences."""
    total_pixels = F.sum("new_pixels").over(Window.partitionBy(*PERIOD_KEYS))
    total_acres = pixels_to_acres(total_pixels, measures.pixel_area_m2)
    severity = F.when(F.col("new_e4") > 0, F.col("severity"))
    is_significant = _area_share("new_e4") >= measures.min_share
    editions_differ = is_change() & (F.abs("diff_ratio") >= measures.min_ratio)
    findings = (
        align_edition_cells(cells, editions)
        .withColumn("total_acres", total_acres)
        .join(legend.rules, CLASS_PAIR_KEYS, "left")
        .groupBy("unit_id")
        .agg(
            F.count_if(severity == INVALID).alias("n_invalid"),
            e4_to_acres(sum_or_zero("new_e4", severity == INVALID)).alias(
                "invalid_acres"
            ),
            F.count_if((severity == UNLIKELY) & is_significant).alias("n_unlikely"),
            F.count_if(editions_differ).alias("n_differences"),
        )
    )
    action = (
        F.when(F.col("n_invalid") > 0, "fix")
        .when(F.col("n_unlikely") + F.col("n_differences") > 0, "inspect")
        .otherwise("pass")
    )
    priority_order = [
        F.desc("invalid_acres"),
        F.desc("n_unlikely"),
        F.desc("n_differences"),
        "unit_id",
    ]
    return with_row_number(
        findings.withColumn("action", action), "queue_no", priority_order
    )


def _with_tile_coordinates(df: DataFrame, tiles: DataFrame) -> DataFrame:
    return df.join(tiles.select("tile_id", "tile_x", "tile_y"), "tile_id", "left")


def required_fixes(
    rows: DataFrame, tiles: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Return invalid transitions per tile, with tile-level pixels and raster-level acres."""
    invalid_codes = legend.ruled_codes.where(F.col("severity") == INVALID).drop(
        "severity"
    )
    counts = materialize(
        rows.join(invalid_codes, "code", "left_semi")
        .groupBy(*DELIVERY_KEYS, "code")
        .agg(F.sum("pixel_count").alias("pixel_count"))
    )
    cell_keys = [*RASTER_KEYS, *CLASS_PAIR_KEYS]
    flags = flag_transitions(
        change_cells(code_totals(counts), legend, measures), legend
    )
    tile_violations = salted_join(
        pair_pixels(counts, invalid_codes, DELIVERY_KEYS),
        flags.select(*cell_keys, F.col("acres").alias("cell_acres")),
        cell_keys,
        spread_by=["tile_id"],
    )
    return _with_tile_coordinates(tile_violations, tiles).select(
        *RASTER_KEYS,
        *legend.axis.pair_labels(),
        "tile_id",
        "pixels",
        "cell_acres",
        "tile_x",
        "tile_y",
    )


def hotspot_tiles(
    rows: DataFrame, tiles: DataFrame, legend: Legend, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` tiles per raster and flagged transition, with their pixel share."""
    cell_keys = [*RASTER_KEYS, *CLASS_PAIR_KEYS]
    tile_pixels = materialize(pair_pixels(rows, legend.ruled_codes, DELIVERY_KEYS))
    totals = tile_pixels.groupBy(*cell_keys).agg(F.sum("pixels").alias("pair_pixels"))
    # Spark also applies the rank limit before the shuffle, so each task emits at most
    # ``top_n`` tiles per cell.
    rank = F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy(F.desc("pixels"), "tile_id")
    )
    top_tiles = tile_pixels.withColumn("rank_no", rank).where(F.col("rank_no") <= top_n)
    return _with_tile_coordinates(top_tiles.join(totals, cell_keys), tiles).select(
        *RASTER_KEYS,
        *legend.axis.pair_labels(),
        "rank_no",
        "severity",
        "tile_id",
        "tile_x",
        "tile_y",
        "pixels",
        (F.col("pixels") / F.col("pair_pixels")).alias("pair_share"),
    )


def persistent_tiles(
    rows: DataFrame, legend: Legend, min_pixels: int = ONE_ACRE_PIXELS
) -> DataFrame:
    """Find tiles with at least ``min_pixels`` of the same flagged transition in several rasters."""
    pair_labels = legend.axis.pair_labels()
    return (
        pair_pixels(rows, legend.ruled_codes, DELIVERY_KEYS)
        .where(F.col("pixels") >= min_pixels)
        .groupBy("tile_id", "unit_id", *pair_labels, "severity")
        .agg(
            F.count("*").alias("n_rasters"),
            F.size(F.collect_set("edition")).cast("bigint").alias("n_editions"),
            F.size(F.collect_set(F.struct("early_year", "late_year")))
            .cast("bigint")
            .alias("n_periods"),
            F.min("pixels").alias("min_pixels"),
            F.max("pixels").alias("max_pixels"),
        )
        .where(F.col("n_rasters") > 1)
    )


def rule_hit_summary(
    rows: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Summarize each configured rule's status, hit counts and flagged area."""
    hits = (
        flag_transitions(filter_cells_by_rules(rows, legend, measures), legend)
        .groupBy("rule_no")
        .agg(
            F.count("*").alias("n_rasters"),
            F.count_distinct("unit_id").alias("n_units"),
            e4_to_acres(F.sum("acres_e4")).alias("acres"),
            F.max("acres").alias("max_acres"),
        )
    )
    status = (
        F.when(F.col("from_ord").isNull() | F.col("to_ord").isNull(), "unknown_class")
        .when(F.col("in_force"), "active")
        .otherwise("overridden")
    )
    return (
        resolve_rule_positions(legend.listed_rules, legend.axis)
        .join(
            legend.rules.select("rule_no", F.lit(True).alias("in_force")),
            "rule_no",
            "left",
        )
        .join(hits, "rule_no", "left")
        .select(
            "rule_no",
            *legend.axis.pair_labels(),
            "severity",
            status.alias("status"),
            *[coalesce_zero(metric).alias(metric) for metric in hits.columns[1:]],
        )
    )


def rule_error_rates(reviews: DataFrame, legend: Legend) -> DataFrame:
    """Compute each rule's confirmed error rate per edition, using the latest verdict per item."""
    latest_verdict = F.max_by(normalize_verdict(), F.struct("reviewed_at", "review_id"))
    verdict = F.col("verdict")
    n_error = F.count_if(verdict == "error")
    n_real = F.count_if(verdict == "real")
    return (
        reviews.join(legend.ruled_codes, "code")
        .groupBy(*DELIVERY_KEYS, "code", *CLASS_PAIR_KEYS, "severity")
        .agg(latest_verdict.alias("verdict"))
        .groupBy("edition", *legend.axis.pair_labels(), "severity")
        .agg(
            F.count("*").alias("n_items"),
            n_error.alias("n_error"),
            n_real.alias("n_real"),
            (F.count("*") - n_error - n_real).alias("n_open"),
            F.try_divide(n_error, n_error + n_real).alias("error_rate"),
        )
    )
