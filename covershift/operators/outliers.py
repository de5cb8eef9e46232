"""Detect anomalous change relative to peers, neighbours or the next period, regardless of rules."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.operators.legend import Legend, is_change
from covershift.operators.skew import balanced_join, broadcast_if_small, exact_medians
from covershift.operators.transitions import (
    delivery_change_totals,
    pair_pixels,
    explode_adjoining_periods,
)
from covershift.schemas import (
    ADJOINING_RASTER_KEYS,
    DELIVERY_KEYS,
    CLASS_PAIR_KEYS,
    RASTER_KEYS,
)
from covershift.session import materialize

# The upper quartile of the normal distribution, which puts a distance measured in median absolute
# deviations on the scale of a z-score (Iglewicz and Hoaglin, 1993).
_NORMAL_Q3_Z_SCORE = 0.6745


def transition_outliers(
    rows: DataFrame, legend: Legend, min_score: float = 3, min_peers: int = 5
) -> DataFrame:
    """Find rasters with a high annual transition rate for their edition, by modified z-score."""
    peer_keys = ["edition", *CLASS_PAIR_KEYS]
    total_pixels = F.sum("pixels").over(Window.partitionBy(*RASTER_KEYS))
    annual_rate = F.try_divide(
        "pixels", total_pixels * (F.col("late_year") - F.col("early_year"))
    )
    rates = materialize(
        pair_pixels(rows, legend.codes, RASTER_KEYS)
        .select(*RASTER_KEYS, *CLASS_PAIR_KEYS, F.ln(annual_rate).alias("log_rate"))
        .where(is_change() & F.col("log_rate").isNotNull())
    )
    medians = (
        exact_medians(rates, peer_keys, "log_rate")
        .where(F.col("n") >= min_peers)
        .withColumnsRenamed({"n": "n_peers", "median": "peer_median"})
    )
    deviation = F.col("log_rate") - F.col("peer_median")
    rate_deviations = rates.join(broadcast_if_small(medians), peer_keys).withColumn(
        "spread", F.abs(deviation)
    )
    median_abs_deviations = broadcast_if_small(
        exact_medians(rate_deviations, peer_keys, "spread")
    )
    return (
        rate_deviations.join(median_abs_deviations, peer_keys)
        .withColumn("score", F.try_divide(_NORMAL_Q3_Z_SCORE * deviation, "median"))
        .where(F.col("score") > min_score)
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "log_rate",
            "peer_median",
            "n_peers",
            "score",
        )
    )


def neighbor_outliers(
    rows: DataFrame,
    tiles: DataFrame,
    legend: Legend,
    factor: float = 3,
    min_neighbors: int = 3,
) -> DataFrame:
    """Find deliveries whose change share exceeds ``factor`` times that of the adjacent tiles.

    Each tile's totals are exploded to its own coordinates and the eight adjacent ones, so a single
    aggregation by coordinates yields both the tile's and its neighbours' totals.
    """
    neighborhood = F.array(
        *[
            make_struct(
                x=F.col("tile_x") + dx, y=F.col("tile_y") + dy, own=(dx, dy) == (0, 0)
            )
            for dx, dy in product((-1, 0, 1), repeat=2)
        ]
    )
    is_center = F.col("own")
    sum_cols = ("changed", "counted")
    changed, counted, near_changed, near_counted = (
        F.col(name).cast("decimal(18, 0)")
        for name in (*sum_cols, "near_changed", "near_counted")
    )
    return (
        delivery_change_totals(rows, legend)
        .join(tiles, ["tile_id", "unit_id"])
        .select(*DELIVERY_KEYS, *sum_cols, F.inline(neighborhood))
        .groupBy(*RASTER_KEYS, F.col("x").alias("tile_x"), F.col("y").alias("tile_y"))
        .agg(
            *[
                F.max(F.when(is_center, F.col(name))).alias(name)
                for name in ("tile_id", *sum_cols)
            ],
            *[sum_or_zero(name, ~is_center).alias(f"near_{name}") for name in sum_cols],
            F.count_if(~is_center).alias("n_neighbors"),
        )
        .where(F.col("n_neighbors") >= min_neighbors)
        .where(changed * near_counted > near_changed * counted * factor)
        .select(
            *DELIVERY_KEYS,
            "tile_x",
            "tile_y",
            "n_neighbors",
            F.try_divide("changed", "counted").alias("change_share"),
            F.try_divide("near_changed", "near_counted").alias("neighbor_share"),
        )
    )


def reversed_transitions(rows: DataFrame, legend: Legend) -> DataFrame:
    """Measure how much of each transition is reversed on the same tile in the next period.

    The second period's from and to classes are swapped, so that a change and its reversal share a
    grouping key. This avoids a tile-level self-join.
    """
    adjoining_periods = materialize(
        explode_adjoining_periods(rows.select(*RASTER_KEYS).distinct())
    )
    changes = rows.where(F.col("pixel_count") > 0).join(legend.change_codes, "code")
    is_first = F.col("is_first")
    aligned_pair_cols = [
        F.when(is_first, F.col(key)).otherwise(F.col(swapped_key)).alias(key)
        for key, swapped_key in (CLASS_PAIR_KEYS, CLASS_PAIR_KEYS[::-1])
    ]
    reversed_pixels = F.least("forward", "backward")
    return (
        balanced_join(changes, adjoining_periods, RASTER_KEYS, spread_by=["tile_id"])
        .select(
            "tile_id",
            "unit_id",
            "edition",
            "years.*",
            *aligned_pair_cols,
            is_first,
            "pixel_count",
        )
        .groupBy("tile_id", *ADJOINING_RASTER_KEYS, *CLASS_PAIR_KEYS)
        .agg(
            sum_or_zero("pixel_count", is_first).alias("forward"),
            sum_or_zero("pixel_count", ~is_first).alias("backward"),
        )
        .groupBy(*ADJOINING_RASTER_KEYS, *legend.axis.pair_labels())
        .agg(
            F.count_if(reversed_pixels > 0).alias("n_tiles"),
            F.sum(reversed_pixels).alias("reversed_pixels"),
            F.sum("forward").alias("forward_pixels"),
        )
        .where(F.col("reversed_pixels") > 0)
        .withColumn("reversed_share", F.try_divide("reversed_pixels", "forward_pixels"))
    )


def rule_candidates(
    rows: DataFrame, legend: Legend, max_share: float = 0.01
) -> DataFrame:
    """Find transitions that match no rule and occur in under ``max_share`` of all deliveries."""
    unmatched_codes = legend.for_join(
        legend.change_codes.join(legend.rules, CLASS_PAIR_KEYS, "left_anti")
    )
    total_deliveries = rows.select(*DELIVERY_KEYS).distinct().agg(F.count("*")).scalar()
    return (
        pair_pixels(rows, unmatched_codes, DELIVERY_KEYS)
        .groupBy(*CLASS_PAIR_KEYS)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_if(F.col("pixels") == 1).alias("n_single_pixel"),
            F.max("pixels").alias("max_pixels"),
        )
        .select(
            *legend.axis.pair_labels(),
            "n_deliveries",
            F.try_divide("n_deliveries", total_deliveries).alias("delivery_share"),
            "n_single_pixel",
            "max_pixels",
        )
        .where(F.col("delivery_share") < max_share)
    )
