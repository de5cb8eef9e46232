"""Total area of each class at each mapped date.

Unlike the matrices, totals include unchanged area, are never rounded, and keep every class under
its lookup name, whether or not it is configured.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import coalesce_zero, pixels_to_acres, sum_or_zero
from covershift.functions.arrays import array_sum, make_struct
from covershift.functions.labels import TOTAL_ACRES, totals_label
from covershift.operators.legend import Legend, fill_unchanged_late_class
from covershift.operators.transitions import explode_adjoining_periods
from covershift.schemas import ADJOINING_RASTER_KEYS, RASTER_KEYS

_DATES = ("early", "late")


def period_totals(tables: DataFrame, legend: Legend) -> DataFrame:
    """Sum ``county_tables`` to ``early_pixels`` and ``late_pixels`` per raster and ``land_cover``.

    A total is null if the class does not occur at that date. Unlabelled codes produce a row with
    a null class and null totals, so that no raster is dropped.
    """
    pixels = F.when(F.col("early_class").isNotNull(), coalesce_zero("pixel_count"))
    date_entries = F.array(
        make_struct(land_cover=F.col("early_class"), early=pixels, late=None),
        make_struct(land_cover=F.col("late_class"), early=None, late=pixels),
    )
    return (
        tables.join(fill_unchanged_late_class(legend.labels), "code", "left")
        .select(*RASTER_KEYS, F.inline(date_entries))
        .groupBy(*RASTER_KEYS, "land_cover")
        .agg(*[F.sum(date).alias(f"{date}_pixels") for date in _DATES])
    )


def _date_totals(totals: DataFrame, date: str, pixel_area_m2: float) -> DataFrame:
    pixels = F.col(f"{date}_pixels")
    acres = pixels_to_acres(pixels, pixel_area_m2)
    return totals.where(pixels.isNotNull()).select(
        *RASTER_KEYS, "land_cover", pixels.alias("pixels"), acres.alias("acres")
    )


def early_totals(totals: DataFrame, pixel_area_m2: float = 1.0) -> DataFrame:
    """Return ``pixels`` and ``acres`` for the classes in ``period_totals`` at the early date."""
    return _date_totals(totals, "early", pixel_area_m2)


def late_totals(totals: DataFrame, pixel_area_m2: float = 1.0) -> DataFrame:
    """Return ``pixels`` and ``acres`` for the classes in ``period_totals`` at the late date."""
    return _date_totals(totals, "late", pixel_area_m2)


def total_acres(totals: DataFrame) -> DataFrame:
    """Add a ``Total Acres`` row per raster to ``period_totals`` and fill null totals with 0."""
    land_covers = F.array_compact(F.array("land_cover", F.lit(TOTAL_ACRES)))
    return (
        totals.withColumn("land_cover", F.explode(land_covers))
        .groupBy(*RASTER_KEYS, "land_cover")
        .agg(
            *[sum_or_zero(f"{date}_pixels").alias(f"{date}_pixels") for date in _DATES]
        )
    )


def _fill_dates(
    totals: DataFrame, group_keys: Sequence[str], pixel_area_m2: float
) -> DataFrame:
    """Return ``acres`` for every class and date in each group, with 0 for missing combinations."""
    years = F.col("early_year"), F.col("late_year")
    date_entries = [
        make_struct(
            label=totals_label(year, *years, F.col("edition")),
            pixels=F.col(f"{date}_pixels"),
        )
        for date, year in zip(_DATES, years, strict=True)
    ]
    matching_entries = F.filter("dates", lambda entry: entry.label == F.col("label"))
    labels = F.flatten(
        F.collect_set("dates.label").over(Window.partitionBy(*group_keys))
    )
    return (
        totals.groupBy(*group_keys, "land_cover")
        .agg(F.flatten(F.collect_list(F.array(*date_entries))).alias("dates"))
        .withColumn("labels", F.array_distinct(labels))
        .withColumn("label", F.explode("labels"))
        .withColumn(
            "acres", pixels_to_acres(array_sum(matching_entries.pixels), pixel_area_m2)
        )
        .select(*group_keys, "label", "land_cover", "acres")
    )


def merge_period_totals(totals: DataFrame, pixel_area_m2: float = 1.0) -> DataFrame:
    """Combine ``total_acres`` across the periods of each edition, one row per date and class."""
    return _fill_dates(totals, ["unit_id", "edition"], pixel_area_m2)


def merge_edition_totals(totals: DataFrame, pixel_area_m2: float = 1.0) -> DataFrame:
    """Combine ``total_acres`` across all editions and periods of each county."""
    return _fill_dates(totals, ["unit_id"], pixel_area_m2)


def order_totals(totals: DataFrame) -> DataFrame:
    """Add ``row_ord``, which ranks each county's classes by name with ``Total Acres`` last."""
    land_cover = F.col("land_cover")
    rank_window = Window.partitionBy("unit_id").orderBy(
        land_cover == TOTAL_ACRES, land_cover
    )
    return totals.withColumn("row_ord", F.dense_rank().over(rank_window))


def class_totals(
    tables: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Build the totals sheet for each county in ``county_tables``, one row per date and class."""
    merged = merge_edition_totals(
        total_acres(period_totals(tables, legend)), pixel_area_m2
    )
    col_ord = (
        F.dense_rank()
        .over(Window.partitionBy("unit_id").orderBy("label"))
        .alias("col_ord")
    )
    return order_totals(merged).select(
        "unit_id", "label", "land_cover", "row_ord", col_ord, "acres"
    )


def middle_year_consistency(
    totals: DataFrame, tolerance_percent: float = 1, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compare the ``period_totals`` of two consecutive periods in their shared year."""
    is_first = F.col("is_first")
    mid_pixels = F.when(is_first, F.col("late_pixels")).otherwise(F.col("early_pixels"))
    pixel_diff = F.col("starting_pixels") - F.col("ending_pixels")
    threshold = tolerance_percent * F.greatest("starting_pixels", "ending_pixels")
    return (
        explode_adjoining_periods(totals)
        .select(
            "unit_id",
            "edition",
            "years.*",
            "land_cover",
            is_first,
            mid_pixels.alias("pixels"),
        )
        .where(F.col("pixels").isNotNull())
        .groupBy(*ADJOINING_RASTER_KEYS, "land_cover")
        .agg(
            sum_or_zero("pixels", is_first).alias("ending_pixels"),
            sum_or_zero("pixels", ~is_first).alias("starting_pixels"),
        )
        .withColumn("gap_acres", pixels_to_acres(pixel_diff, pixel_area_m2))
        .withColumn("consistent", 100 * F.abs(pixel_diff) <= threshold)
    )
