"""Map accuracy assessment against ground-truth observations of individual pixels.

Areas are adjusted with the stratified estimator of Olofsson et al., "Good practices for estimating
area and assessing accuracy of land change" (2014), in which each mapped class is a stratum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import coalesce_zero, pixels_to_acres, sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.operators.pixels import (
    CHIP_KEYS,
    chip_coordinates,
    count_sequences,
    map_periods,
    pixel_position,
)
from covershift.operators.skew import balanced_join
from covershift.schemas import CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.session import materialize

_POOLED_MAP_KEYS = ["edition", "map_year"]


def ground_samples(points: DataFrame, chips: DataFrame, axis: ClassAxis) -> DataFrame:
    """Pair each point's observed class (``seen``) with its ``mapped`` class in each edition.

    Points are deduplicated to the latest observation per pixel, year and sampling design. That
    observation is dropped if its class is unknown.
    """
    latest_class = F.max_by(
        axis.position("seen_class"), F.struct("seen_at", "point_id")
    )
    return (
        points.groupBy("design", "unit_id", "map_year", "x", "y")
        .agg(latest_class.alias("seen"))
        .select("*", *chip_coordinates())
        .join(chips, ["unit_id", "map_year", *CHIP_KEYS])
        .withColumn("mapped", pixel_position(F.col("pixels")[F.col("index")], axis))
        .dropna(subset=["seen", "mapped"])
        .select("design", "unit_id", *_POOLED_MAP_KEYS, "x", "y", "seen", "mapped")
    )


def map_accuracy(
    points: DataFrame, chips: DataFrame, axis: ClassAxis, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Compute accuracy metrics and error-adjusted area per edition, year and class.

    Each class's mapped area is reallocated in proportion to the observed classes of its samples.
    A class with fewer than two samples keeps its mapped area, so the total area is preserved.
    ``error_acres`` is one standard error.
    """
    mapped_counts = count_sequences(chips, _POOLED_MAP_KEYS, {"mapped": "pixels"}, axis)
    random_points = points.where(F.col("design") == "random")
    samples = ground_samples(random_points, chips, axis).select(
        *_POOLED_MAP_KEYS, "mapped", "seen"
    )
    stratum_window = Window.partitionBy(*_POOLED_MAP_KEYS, "mapped")
    confusion_matrix = (
        samples.withColumn("n", F.lit(1))
        .unionByName(
            mapped_counts.withColumn("seen", F.col("mapped")), allowMissingColumns=True
        )
        .groupBy(*_POOLED_MAP_KEYS, "mapped", "seen")
        .agg(sum_or_zero("n").alias("n"), F.sum("pixels").alias("pixels"))
        .withColumn("size", F.sum("n").over(stratum_window))
        .withColumn(
            "acres",
            pixels_to_acres(F.sum("pixels").over(stratum_window), pixel_area_m2),
        )
    )
    n_samples, acres = F.col("size"), F.col("acres")
    is_mapped = F.col("mapped") == F.col("ord")
    is_observed = F.col("seen") == F.col("ord")
    is_correct = is_mapped & is_observed
    share = F.when(n_samples > 1, F.try_divide("n", n_samples)).otherwise(
        is_correct.cast("int")
    )
    variance = F.when(
        n_samples > 1, F.try_divide(acres * acres * share * (1 - share), n_samples - 1)
    )
    n_mapped, n_seen, n_agree = (
        sum_or_zero("n", cond) for cond in (is_mapped, is_observed, is_correct)
    )
    return (
        confusion_matrix.withColumn(
            "ord", F.explode(F.array_distinct(F.array("mapped", "seen")))
        )
        .groupBy(*_POOLED_MAP_KEYS, axis.name("ord").alias("land_cover"))
        .agg(
            coalesce_zero(F.max(F.when(is_mapped, acres))).alias("mapped_acres"),
            n_mapped.alias("n_mapped"),
            n_seen.alias("n_seen"),
            n_agree.alias("n_agree"),
            F.try_divide(n_agree, n_mapped).alias("users_accuracy"),
            F.try_divide(n_agree, n_seen).alias("producers_accuracy"),
            sum_or_zero(acres * share, is_observed).alias("adjusted_acres"),
            F.sqrt(sum_or_zero(variance, is_observed)).alias("error_acres"),
        )
    )


def ground_sites(points: DataFrame, chips: DataFrame, axis: ClassAxis) -> DataFrame:
    """Return the ``mapped`` and ``seen`` class pairs of pixels observed at both dates of a raster.

    Only the sampled pixels are paired across dates, never whole chips.
    """
    pixel_window = Window.partitionBy("design", "unit_id", "edition", "x", "y").orderBy(
        "map_year"
    )
    pair_cols = {
        source: make_struct(
            from_ord=F.col(source), to_ord=F.lead(source).over(pixel_window)
        )
        for source in ("mapped", "seen")
    }
    transitions = (
        ground_samples(points, chips, axis)
        .withColumns(pair_cols | {"late_year": F.lead("map_year").over(pixel_window)})
        .withColumnRenamed("map_year", "early_year")
    )
    return balanced_join(
        transitions, materialize(map_periods(chips)), RASTER_KEYS, ["x", "y"]
    )


def check_transitions(points: DataFrame, chips: DataFrame, legend: Legend) -> DataFrame:
    """Count confirmed, misclassified and missed changes per edition, design and transition.

    Sampling designs are reported separately because points targeted at suspected errors are a
    biased sample.
    """
    mapped = F.col("mapped")
    observed = F.col("seen")
    pair = F.struct(*CLASS_PAIR_KEYS)
    early_matches, late_matches = (
        mapped[key] == observed[key] for key in CLASS_PAIR_KEYS
    )
    conditions = {
        "n_mapped": mapped == pair,
        "n_real": (mapped == pair) & early_matches & late_matches,
        "n_early_wrong": (mapped == pair) & ~early_matches & late_matches,
        "n_late_wrong": (mapped == pair) & early_matches & ~late_matches,
        "n_both_wrong": (mapped == pair) & ~early_matches & ~late_matches,
        "n_seen": observed == pair,
        "n_missed": (observed == pair) & (mapped["from_ord"] == mapped["to_ord"]),
    }
    return (
        ground_sites(points, chips, legend.axis)
        .select("*", F.inline(F.array_distinct(F.array(mapped, observed))))
        .where(is_change())
        .groupBy("edition", "design", *CLASS_PAIR_KEYS)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .join(legend.rules, CLASS_PAIR_KEYS, "left")
        .select(
            "edition",
            "design",
            *legend.axis.pair_labels(),
            "severity",
            *conditions,
            F.try_divide("n_real", "n_mapped").alias("real_share"),
            F.try_divide("n_missed", "n_seen").alias("missed_share"),
        )
    )
