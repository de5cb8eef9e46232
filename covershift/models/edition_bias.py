"""Regression of new-edition transition area on old-edition area for the same tile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.operators.editions import pivot_editions
from covershift.operators.legend import Legend
from covershift.schemas import EDITIONS, CLASS_PAIR_KEYS, PERIOD_KEYS


def edition_bias(
    rows: DataFrame,
    legend: Legend,
    min_observations: int = 30,
    min_distinct: int = 10,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Fit a least-squares line of log new pixels on log old pixels per transition, across tiles.

    Transitions with too few tiles, or too few distinct areas in either edition, are excluded.
    """
    changes = rows.where(F.col("pixel_count") > 0).join(legend.change_codes, "code")
    x, y = F.ln("old_pixels"), F.ln("new_pixels")
    # A theta sketch is exact up to its capacity, which is set well above min_distinct.
    lg_nom_entries = max(4, min_distinct.bit_length() + 4)
    distinct_counts = [
        F.theta_sketch_estimate(F.theta_sketch_agg(col_name, lg_nom_entries))
        for col_name in ("old_pixels", "new_pixels")
    ]
    regression_aggs = [
        F.count("*").alias("n_observations"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
    ]
    return (
        pivot_editions(
            changes,
            ["tile_id", *PERIOD_KEYS, *CLASS_PAIR_KEYS],
            editions,
            pixels=F.col("pixel_count"),
        )
        .dropna(subset=["old_pixels", "new_pixels"])
        .groupBy(*legend.axis.pair_labels())
        .agg(*regression_aggs, F.least(*distinct_counts).alias("n_distinct"))
        .where(F.col("n_observations") >= min_observations)
        .where(F.col("n_distinct") >= min_distinct)
        .drop("n_distinct")
    )
