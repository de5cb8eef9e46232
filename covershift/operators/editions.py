"""Comparison of two map editions over the periods that both cover.

``editions`` always lists the new edition first. Differences are new minus old.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import (
    acres_to_e4,
    e4_to_acres,
    coalesce_zero,
    pixels_to_acres,
)
from covershift.functions.arrays import array_sum
from covershift.functions.labels import is_total_change, report_label
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.operators.matrix import densify_cells
from covershift.operators.skew import exact_medians
from covershift.schemas import EDITIONS, CLASS_PAIR_KEYS, PERIOD_KEYS
from covershift.session import materialize
from covershift.settings import Measures


def validate_edition_pair(editions: Sequence[str]) -> tuple[str, str]:
    """Return ``(new, old)``, raising ``ValueError`` unless given exactly two distinct editions."""
    if isinstance(editions, str) or len(editions) != 2 or editions[0] == editions[1]:
        raise ValueError(
            f"A comparison takes exactly two different editions, not {editions!r}"
        )
    return editions[0], editions[1]


def pivot_editions(
    df: DataFrame, keys: Sequence[str], editions: Sequence[str], **metrics: Column
) -> DataFrame:
    """Sum each metric by ``keys`` into ``new_<name>`` and ``old_<name>``; null if no rows match."""
    edition_by_prefix = dict(
        zip(("new", "old"), validate_edition_pair(editions), strict=True)
    )
    agg_exprs = [
        F.sum(F.when(F.col("edition") == edition, metric)).alias(f"{prefix}_{name}")
        for name, metric in metrics.items()
        for prefix, edition in edition_by_prefix.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def _period_in_both(metric: str) -> Column:
    window = Window.partitionBy(*PERIOD_KEYS)
    return (F.count(f"new_{metric}").over(window) > 0) & (
        F.count(f"old_{metric}").over(window) > 0
    )


def subtract_matrices(
    matrices: DataFrame, editions: Sequence[str] = EDITIONS, by_county: bool = False
) -> DataFrame:
    """Align two editions' long-format matrices by label and subtract them, including margins.

    ``diff_e4`` is null for labels present in only one edition. Every row also gets ``total_e4``,
    the new edition's total change. Set ``by_county`` to skip the repartition when the input is
    already partitioned by county.
    """
    group_keys = [*PERIOD_KEYS, "row_label", "col_label"]
    new, old = F.col("new_e4"), F.col("old_e4")
    total_change = F.max(F.when(is_total_change(), new)).over(
        Window.partitionBy(*PERIOD_KEYS)
    )
    selected_matrices = matrices.where(F.col("edition").isin(*editions))
    if not by_county:
        selected_matrices = selected_matrices.repartition("unit_id")
    return (
        pivot_editions(
            selected_matrices, group_keys, editions, e4=acres_to_e4(F.col("acres"))
        )
        .withColumns(
            {
                "diff_e4": new - old,
                "total_e4": total_change,
                "in_both": _period_in_both("e4"),
            }
        )
        .where("in_both")
        .drop("in_both")
    )


def normalize_difference(differences: DataFrame) -> DataFrame:
    """Add ``diff_ratio``: the difference divided by the new edition's total change (null if 0)."""
    return differences.withColumn("diff_ratio", F.try_divide("diff_e4", "total_e4"))


def compare_editions(
    matrices: DataFrame, editions: Sequence[str] = EDITIONS, by_county: bool = False
) -> DataFrame:
    """Build the difference sheet for each county and period with a matrix in both editions."""
    new, old = validate_edition_pair(editions)
    return normalize_difference(
        subtract_matrices(matrices, editions, by_county)
    ).select(
        *PERIOD_KEYS,
        "row_label",
        "col_label",
        report_label(F.lit(new), F.lit(old)).alias("sheet"),
        e4_to_acres(F.col("diff_e4")).alias("diff_acres"),
        "diff_ratio",
    )


def align_edition_cells(
    cells: DataFrame, editions: Sequence[str] = EDITIONS
) -> DataFrame:
    """Align both editions' ``change_cells`` by period and class pair, keeping the matrix sparse.

    ``new_e4`` and ``old_e4`` are 0 for a missing cell. ``in_both`` indicates whether both editions
    cover the period; ``diff_ratio`` is null if they do not.
    """
    pivoted = pivot_editions(
        cells,
        [*PERIOD_KEYS, *CLASS_PAIR_KEYS],
        editions,
        e4=F.col("acres_e4"),
        pixels=F.col("pixels"),
    )
    new = coalesce_zero("new_e4")
    old = coalesce_zero("old_e4")
    ratio = F.try_divide(
        new - old, F.sum("new_e4").over(Window.partitionBy(*PERIOD_KEYS))
    )
    in_both = _period_in_both("e4")
    return pivoted.withColumns(
        {
            "new_e4": new,
            "old_e4": old,
            "in_both": in_both,
            "diff_ratio": F.when(in_both, ratio),
        }
    )


def _cell_acres(*prefixes: str) -> list[Column]:
    return [
        e4_to_acres(F.col(f"{prefix}_e4")).alias(f"{prefix}_acres")
        for prefix in prefixes
    ]


def significant_differences(
    cells: DataFrame,
    axis: ClassAxis,
    min_ratio: float = Measures.min_ratio,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Rank the transitions that differ by at least ``min_ratio`` of the period's total change."""
    abs_diff = F.abs(F.col("new_e4") - F.col("old_e4"))
    rank = F.row_number().over(
        Window.partitionBy(*PERIOD_KEYS).orderBy(abs_diff.desc(), *CLASS_PAIR_KEYS)
    )
    return (
        align_edition_cells(cells, editions)
        .where(is_change() & (F.abs("diff_ratio") >= min_ratio))
        .withColumn("rank_no", rank)
        .select(
            *PERIOD_KEYS,
            *axis.pair_labels(),
            *_cell_acres("new", "old"),
            "diff_ratio",
            "rank_no",
        )
    )


def flags_across_editions(
    cells: DataFrame, legend: Legend, editions: Sequence[str] = EDITIONS
) -> DataFrame:
    """Label flagged transitions as ``resolved``, ``kept`` or ``introduced`` by the new edition."""
    in_new = F.col("new_e4") > 0
    in_old = F.col("old_e4") > 0
    outcome = F.when(~in_new, "resolved").when(~in_old, "introduced").otherwise("kept")
    return (
        align_edition_cells(cells, editions)
        .where(F.col("in_both") & (in_new | in_old))
        .join(legend.rules, CLASS_PAIR_KEYS)
        .select(
            *PERIOD_KEYS,
            *legend.axis.pair_labels(),
            "severity",
            *_cell_acres("old", "new"),
            outcome.alias("outcome"),
        )
    )


def _difference_ratios(
    cells: DataFrame, axis: ClassAxis, editions: Sequence[str]
) -> DataFrame:
    """Compute the difference ``ratio`` per off-diagonal cell and comparable period, zeros included.

    One array per period is materialized, so reading the result repeatedly is cheap.
    """
    new, old = (
        F.first(
            F.when(F.col("edition") == edition, F.flatten("grid")), ignorenulls=True
        )
        for edition in validate_edition_pair(editions)
    )
    period_diffs = (
        densify_cells(cells, axis)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.zip_with(new, old, lambda a, b: a - b).alias("gaps"),
            array_sum(new).alias("total"),
        )
        .where(F.col("gaps").isNotNull() & (F.col("total") > 0))
        .select("gaps", "total")
    )
    return (
        materialize(period_diffs)
        .select("total", F.posexplode("gaps").alias("slot", "gap"))
        .withColumns(
            {**axis.pair_at(F.col("slot")), "ratio": F.col("gap") / F.col("total")}
        )
        .where(is_change())
    )


def systematic_differences(
    cells: DataFrame,
    axis: ClassAxis,
    min_periods: int = 10,
    min_percent: float = 80,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Summarize the distribution of each transition's edition difference across all counties.

    A difference is ``systematic`` if it is nonzero in at least ``min_periods`` periods and has the
    same sign in at least ``min_percent`` percent of those.
    """
    ratios = _difference_ratios(cells, axis, editions)
    ratio_stats = ratios.groupBy(*CLASS_PAIR_KEYS).agg(
        F.count_if(F.col("ratio") > 0).alias("n_up"),
        F.count_if(F.col("ratio") < 0).alias("n_down"),
        F.avg(F.abs("ratio")).alias("mean_abs_ratio"),
    )
    n_nonzero = F.col("n_up") + F.col("n_down")
    has_consistent_sign = 100 * F.greatest("n_up", "n_down") >= min_percent * n_nonzero
    return ratio_stats.join(
        exact_medians(ratios, CLASS_PAIR_KEYS, "ratio"), CLASS_PAIR_KEYS
    ).select(
        *axis.pair_labels(),
        F.col("n").alias("n_periods"),
        "n_up",
        "n_down",
        F.col("median").alias("median_ratio"),
        "mean_abs_ratio",
        ((n_nonzero >= min_periods) & has_consistent_sign).alias("systematic"),
    )


def totals_shift(
    totals: DataFrame, editions: Sequence[str] = EDITIONS, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compare the class areas from ``total_acres`` between editions for each mapped year."""
    pixels_by_year = F.create_map(
        "early_year", "early_pixels", "late_year", "late_pixels"
    )
    yearly_totals = totals.select(
        "*", F.explode(pixels_by_year).alias("map_year", "pixels")
    )
    group_keys = [*PERIOD_KEYS, "map_year", "land_cover"]
    new = coalesce_zero("new_pixels")
    old = coalesce_zero("old_pixels")
    return (
        pivot_editions(yearly_totals, group_keys, editions, pixels=F.col("pixels"))
        .withColumn("in_both", _period_in_both("pixels"))
        .where(F.col("in_both") & ((new > 0) | (old > 0)))
        .select(
            *group_keys,
            pixels_to_acres(old, pixel_area_m2).alias("old_acres"),
            pixels_to_acres(new, pixel_area_m2).alias("new_acres"),
            pixels_to_acres(new - old, pixel_area_m2).alias("shift_acres"),
            F.try_divide(new - old, old).alias("shift_ratio"),
        )
    )


def tile_disagreement(
    tile_rows: DataFrame, legend: Legend, editions: Sequence[str] = EDITIONS
) -> DataFrame:
    """Score edition disagreement per tile (0 to 1) and find the class pair that differs most."""
    axis = legend.axis
    tile_keys = ["tile_id", *PERIOD_KEYS]
    # Unchanged area only indicates that the tile was mapped, so group it under one null class pair.
    changes = tile_rows.join(legend.codes, "code").withColumns(
        {
            name: F.when(is_change(), F.col(name))
            for name in (*CLASS_PAIR_KEYS, "pixel_count")
        }
    )
    abs_diff = F.abs(coalesce_zero("new_pixels") - coalesce_zero("old_pixels"))
    combined_pixels = F.col("old_pixels") + F.col("new_pixels")
    return (
        pivot_editions(
            changes,
            [*tile_keys, *CLASS_PAIR_KEYS],
            editions,
            pixels=coalesce_zero("pixel_count"),
        )
        .groupBy(*tile_keys)
        .agg(
            F.sum("old_pixels").alias("old_pixels"),
            F.sum("new_pixels").alias("new_pixels"),
            F.sum(abs_diff).alias("gap_pixels"),
            F.max_by(axis.slot(), abs_diff * axis.n_slots - axis.slot()).alias(
                "widest"
            ),
        )
        .where(combined_pixels.isNotNull() & (F.col("gap_pixels") > 0))
        .withColumns(axis.pair_at(F.col("widest")))
        .select(
            *tile_keys,
            "old_pixels",
            "new_pixels",
            "gap_pixels",
            (F.col("gap_pixels") / combined_pixels).alias("disagreement"),
            *axis.pair_labels(),
        )
    )
