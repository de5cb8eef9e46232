"""County and state area statistics. Codes are summed by class pair; values are not rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import pixels_to_acres
from covershift.functions.arrays import with_pushdown_barrier, make_struct
from covershift.functions.labels import explode_state_and_region, extract_state_fips
from covershift.functions.years import period_name
from covershift.operators.legend import Legend, is_change
from covershift.operators.matrix import class_decrease, class_increase, densify_cells
from covershift.operators.transitions import pair_pixels
from covershift.schemas import NEW_EDITION, CLASS_PAIR_KEYS, RASTER_KEYS


def _acres(pixel_col: str, pixel_area_m2: float) -> Column:
    return pixels_to_acres(F.col(pixel_col), pixel_area_m2)


def pixel_share(*keys: str) -> Column:
    """Return each row's share of total ``pixels`` per ``keys``. Assumes small window partitions."""
    return F.col("pixels") / F.sum("pixels").over(Window.partitionBy(*keys))


def transition_areas(
    rat_rows: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compute each transition's area and its share of the source and target classes."""
    return (
        pair_pixels(rat_rows, legend.codes, RASTER_KEYS)
        .repartition(*RASTER_KEYS)
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "pixels",
            _acres("pixels", pixel_area_m2).alias("acres"),
            pixel_share(*RASTER_KEYS, "from_ord").alias("from_share"),
            pixel_share(*RASTER_KEYS, "to_ord").alias("to_share"),
        )
    )


def top_transitions(
    rat_rows: DataFrame, legend: Legend, top_n: int = 5, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Return each raster's ``top_n`` transitions with individual and cumulative change shares."""
    raster_window = Window.partitionBy(*RASTER_KEYS)
    rank_window = raster_window.orderBy(F.desc("pixels"), *CLASS_PAIR_KEYS)
    return (
        pair_pixels(rat_rows, legend.change_codes, RASTER_KEYS)
        .select(
            *RASTER_KEYS,
            F.row_number().over(rank_window).alias("rank_no"),
            *legend.axis.pair_labels(),
            _acres("pixels", pixel_area_m2).alias("acres"),
            pixel_share(*RASTER_KEYS).alias("change_share"),
            (
                F.sum("pixels").over(rank_window) / F.sum("pixels").over(raster_window)
            ).alias("running_share"),
        )
        .where(F.col("rank_no") <= top_n)
    )


def annual_class_change(
    rat_rows: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compute gain, loss and annualized net change per raster and class."""
    changed_pixels = F.when(is_change(), F.col("pixels")).otherwise(0)
    class_contributions = F.array(
        make_struct(
            ord=F.col("from_ord"), early=F.col("pixels"), loss=changed_pixels, gain=0
        ),
        make_struct(ord=F.col("to_ord"), early=0, loss=0, gain=changed_pixels),
    )
    metrics = ("early", "loss", "gain")
    period_years = F.col("late_year") - F.col("early_year")
    net_per_year = F.try_divide(
        pixels_to_acres(F.col("gain") - F.col("loss"), pixel_area_m2), period_years
    )
    return (
        pair_pixels(rat_rows, legend.codes, RASTER_KEYS)
        .select(*RASTER_KEYS, F.inline(class_contributions))
        .groupBy(*RASTER_KEYS, "ord")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
        .select(
            *RASTER_KEYS,
            legend.axis.name("ord").alias("land_cover"),
            *[
                _acres(metric, pixel_area_m2).alias(f"{metric}_acres")
                for metric in metrics
            ],
            net_per_year.alias("net_acres_per_year"),
            F.try_divide(net_per_year, _acres("early", pixel_area_m2)).alias(
                "annual_rate"
            ),
        )
    )


def _by_state_and_period(raster_stats: DataFrame, years: DataFrame) -> DataFrame:
    """Add ``period`` and ``state``, duplicating each row for the region-wide rollup."""
    return (
        raster_stats.join(years, "unit_id")
        .withColumn("period", period_name())
        .where(F.col("period").isNotNull())
        .select("*", explode_state_and_region(extract_state_fips()))
    )


def state_change_rollup(
    rat_rows: DataFrame, years: DataFrame, legend: Legend, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Roll up transitions by state and region, aligning counties on first and second period."""
    group_keys = ["state", "edition", "period"]
    return (
        _by_state_and_period(
            pair_pixels(rat_rows, legend.change_codes, RASTER_KEYS), years
        )
        .groupBy(*group_keys, *CLASS_PAIR_KEYS)
        .agg(F.sum("pixels").alias("pixels"), F.count("*").alias("n_units"))
        .select(
            *group_keys,
            *legend.axis.pair_labels(),
            _acres("pixels", pixel_area_m2).alias("acres"),
            "n_units",
            pixel_share(*group_keys).alias("change_share"),
        )
    )


def state_class_totals(
    totals: DataFrame, years: DataFrame, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Sum ``total_acres`` per state and for the region, at both dates of each period."""
    group_keys = ["state", "edition", "period", "land_cover"]
    early, late = F.col("early"), F.col("late")
    return (
        _by_state_and_period(totals, years)
        .groupBy(*group_keys)
        .agg(F.sum("early_pixels").alias("early"), F.sum("late_pixels").alias("late"))
        .where((early > 0) | (late > 0))
        .select(
            *group_keys,
            pixels_to_acres(early, pixel_area_m2).alias("early_acres"),
            pixels_to_acres(late, pixel_area_m2).alias("late_acres"),
            pixels_to_acres(late - early, pixel_area_m2).alias("net_acres"),
        )
    )


def _project_next_cover(class_areas: Column, positions: Column) -> Column:
    """Advance ``class_areas`` one step using the row-normalized transition matrix ``grid``."""

    def compute_inflow(from_ord: Column, to_ord: Column) -> Column:
        share = F.try_divide(
            F.col("grid")[from_ord - 1][to_ord - 1], F.col("early_pixels")[from_ord - 1]
        )
        return class_areas[from_ord - 1] * F.coalesce(
            share, (from_ord == to_ord).cast("double")
        )

    return F.transform(
        positions,
        lambda to_ord: F.aggregate(
            positions, F.lit(0.0), lambda acc, x: acc + compute_inflow(x, to_ord)
        ),
    )


def cover_projection(
    rat_rows: DataFrame,
    legend: Legend,
    steps: int = 10,
    edition: str = NEW_EDITION,
    pixel_area_m2: float = 1.0,
) -> DataFrame:
    """Project each county's class areas by applying its latest transition matrix ``steps`` times.

    A class absent at the start of the latest period is an absorbing state: it never loses area.
    """
    axis = legend.axis
    pair_counts = pair_pixels(
        rat_rows.where(F.col("edition") == edition), legend.codes, RASTER_KEYS
    )
    recency_window = Window.partitionBy("unit_id").orderBy(
        F.desc("late_year"), F.desc("early_year")
    )
    latest_matrices = (
        densify_cells(pair_counts.repartition("unit_id"), axis, "pixels")
        .withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") == 1)
        .withColumn(
            "early_pixels", with_pushdown_barrier(class_decrease(F.col("grid")))
        )
    )
    late_pixels = class_increase(F.col("grid"))
    initial_areas = F.transform(
        late_pixels, lambda pixels: pixels_to_acres(pixels, pixel_area_m2)
    )
    projections = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array(initial_areas),
        lambda acc, _: F.array_append(
            acc, _project_next_cover(F.element_at(acc, -1), axis.positions())
        ),
    )
    period_years = F.col("late_year") - F.col("early_year")
    return (
        latest_matrices.select(
            *RASTER_KEYS, F.posexplode(projections).alias("step_no", "cover")
        )
        .where(F.col("step_no") > 0)
        .select("*", F.posexplode("cover").alias("index", "acres"))
        .withColumn("ord", F.col("index") + 1)
        .select(
            "unit_id",
            "step_no",
            axis.name("ord").alias("land_cover"),
            (F.col("late_year") + F.col("step_no") * period_years).alias("map_year"),
            "acres",
        )
    )
