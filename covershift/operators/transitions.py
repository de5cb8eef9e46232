"""Aggregate tile-level attribute rows into per-raster transitions.

Duplicate rows are always summed. Aggregation happens before any shuffle by county, so large
counties do not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import pixels_to_acres, sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.schemas import DELIVERY_KEYS, RASTER_KEYS


def code_totals(rows: DataFrame) -> DataFrame:
    """Sum ``pixel_count`` per raster and code. The sum is null if all counts are null."""
    return rows.groupBy(*RASTER_KEYS, "code").agg(
        F.sum("pixel_count").alias("pixel_count")
    )


def county_tables(rows: DataFrame, legend: Legend) -> DataFrame:
    """Return ``code_totals`` partitioned by county, as input for matrices and totals.

    Unlabelled codes are grouped under a single null code. This retains every raster and bounds
    its row count by the size of the lookup. Downstream aggregations and windows within a county
    need no further shuffle.
    """
    labelled = legend.labels.where(F.col("label").isNotNull()).select(
        F.col("code").alias("known")
    )
    joined = rows.join(labelled, F.col("code") == F.col("known"), "left")
    return code_totals(joined.withColumn("code", F.col("known"))).repartition("unit_id")


def abbreviate_classes(transitions: DataFrame, axis: ClassAxis) -> DataFrame:
    """Add ``from_class`` and ``to_class``. Names that are not on the axis pass through."""
    indexed = transitions.withColumns(
        {"_early": axis.position("early_class"), "_late": axis.position("late_class")}
    )
    from_class = F.coalesce(axis.label("_early"), "early_class")
    to_class = F.coalesce(axis.label("_late"), "late_class", from_class)
    return indexed.withColumns({"from_class": from_class, "to_class": to_class}).drop(
        "_early", "_late"
    )


def project_transitions(decoded: DataFrame, pixel_area_m2: float = 1.0) -> DataFrame:
    """Select the output columns of a decoded attribute table."""
    acres = pixels_to_acres(F.col("pixel_count"), pixel_area_m2).alias("acres")
    class_cols = ["early_class", "late_class", "from_class", "to_class"]
    return decoded.select(*RASTER_KEYS, "code", "pixel_count", acres, *class_cols)


def decode_transitions(
    rows: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Return per-raster code totals with class names and acres. Unknown codes get null names."""
    class_names = abbreviate_classes(legend.labels, legend.axis)
    totals = code_totals(rows.where(F.col("code").isNotNull()))
    return project_transitions(totals.join(class_names, "code", "left"), pixel_area_m2)


def pair_pixels(rows: DataFrame, codes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum positive counts into ``pixels`` by ``keys`` and class pair, across the pair's codes.

    ``codes`` is one of the legend's code tables. It filters the rows and supplies the class pair.
    """
    pair_cols = [column for column in codes.columns if column != "code"]
    return (
        rows.where(F.col("pixel_count") > 0)
        .join(codes, "code")
        .groupBy(*keys, *pair_cols)
        .agg(F.sum("pixel_count").alias("pixels"))
    )


def delivery_change_totals(rows: DataFrame, legend: Legend) -> DataFrame:
    """Sum each delivery's pixels with configured classes (``counted``) and the ``changed`` subset.

    Deliveries without counted pixels are excluded.
    """
    return (
        rows.where(F.col("pixel_count") > 0)
        .join(legend.codes, "code")
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.sum("pixel_count").alias("counted"),
            sum_or_zero("pixel_count", is_change()).alias("changed"),
        )
    )


def explode_adjoining_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one row per adjacent period in the same county and edition.

    ``years`` holds the ``early_year``, ``middle_year`` and ``late_year`` of the two periods, and
    ``is_first`` is true if the row's period is the earlier one. Expects few rows per raster.
    """
    early = F.col("early_year")
    late = F.col("late_year")

    def pair_if_adjacent(other: Column) -> Column:
        with_next = make_struct(
            early_year=early, middle_year=late, late_year=other.late_year
        )
        with_previous = make_struct(
            early_year=other.early_year, middle_year=early, late_year=late
        )
        return F.coalesce(
            F.when(
                late == other.early_year, make_struct(years=with_next, is_first=True)
            ),
            F.when(
                early == other.late_year,
                make_struct(years=with_previous, is_first=False),
            ),
        )

    periods = F.collect_set(F.struct(early, late)).over(
        Window.partitionBy("unit_id", "edition")
    )
    return (
        df.withColumn("periods", periods)
        .select(*df.columns, F.inline(F.transform("periods", pair_if_adjacent)))
        .where(F.col("is_first").isNotNull())
    )
