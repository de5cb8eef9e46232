"""Pixel-level quality checks on classified rasters stored as square chips.

Pixels are shuffled only as whole chips, keyed by location, and are counted or filtered in the
task that unpacks them. A pixel is included only if it has a configured class on every date involved.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import pixels_to_acres, sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.functions.years import years_in_order
from covershift.operators.areas import pixel_share
from covershift.operators.counties import YEAR_COLUMNS
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.operators.skew import balanced_join, salt
from covershift.schemas import NEW_EDITION, OLD_EDITION, CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.session import materialize

CHIP_SIZE = 32
CHIP_KEYS = ["chip_x", "chip_y"]
MAP_KEYS = ["unit_id", "edition", "map_year"]
NEIGHBOR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)
]
_BYTE_VALUES = 256


def build_position_lookup(axis: ClassAxis) -> np.ndarray:
    """Build a lookup table from pixel value to axis position, with 0 for unmapped values."""
    lookup = np.zeros(_BYTE_VALUES, np.uint8)
    for position, value in enumerate(axis.pixel_values, start=1):
        if 0 < value <= np.iinfo(np.int8).max:
            lookup[value] = position
    return lookup


def chip_positions(chips: pa.Array, lookup: np.ndarray) -> np.ndarray:
    """Flatten an Arrow column of chips and map each pixel to its axis position."""
    return lookup[chips.flatten().to_numpy().view(np.uint8)]


def pixel_position(value: Column, axis: ClassAxis) -> Column:
    """Return the axis position of a pixel value, or null if it has no configured class."""
    position = F.array_position(F.lit(list(axis.pixel_values)), value)
    return F.when(position > 0, position.cast("int"))


def chip_coordinates() -> list[Column]:
    """Convert pixel coordinates ``x``, ``y`` to ``chip_x``, ``chip_y`` and an ``index`` in the chip."""
    offsets = {axis: F.pmod(axis, F.lit(CHIP_SIZE)) for axis in "xy"}
    chip_cols = [
        F.call_function("div", F.col(axis) - offsets[axis], F.lit(CHIP_SIZE)).alias(
            f"chip_{axis}"
        )
        for axis in "xy"
    ]
    return [
        *chip_cols,
        (offsets["y"] * CHIP_SIZE + offsets["x"]).cast("int").alias("index"),
    ]


def map_periods(chips: DataFrame) -> DataFrame:
    """Return the raster keys for each pair of consecutive map years per county and edition."""
    year_window = Window.partitionBy("unit_id", "edition").orderBy("map_year")
    next_year = F.lead("map_year").over(year_window)
    return (
        chips.select(*MAP_KEYS)
        .distinct()
        .select(*MAP_KEYS, next_year)
        .toDF(*RASTER_KEYS)
        .dropna()
    )


def chip_pairs(chips: DataFrame) -> DataFrame:
    """Return the ``early`` and ``late`` pixel arrays for each chip of each raster.

    A raster spans two consecutive map years of a county's edition. A chip missing in one year is
    excluded from both adjacent periods and is not paired across the gap.
    """
    series_keys = ["unit_id", "edition"]
    salted = chips.withColumn("_salt", salt(*CHIP_KEYS))
    all_years = F.flatten(F.collect_set("years").over(Window.partitionBy(*series_keys)))
    series_years = (
        salted.groupBy(*series_keys, "_salt")
        .agg(F.collect_set("map_year").alias("years"))
        .withColumn("years", F.array_distinct(all_years))
    )
    next_year = F.array_min(F.filter("years", lambda year: year > F.col("map_year")))
    chip_window = Window.partitionBy(*series_keys, "_salt", *CHIP_KEYS).orderBy(
        "map_year"
    )
    return (
        salted.join(series_years, [*series_keys, "_salt"])
        .select(
            *series_keys,
            F.col("map_year").alias("early_year"),
            F.lead("map_year").over(chip_window).alias("late_year"),
            *CHIP_KEYS,
            F.col("pixels").alias("early"),
            F.lead("pixels").over(chip_window).alias("late"),
            next_year.alias("next_year"),
        )
        .where(F.col("late_year") == F.col("next_year"))
        .drop("next_year")
    )


def count_sequences(
    stacks: DataFrame, keys: Sequence[str], layers: dict[str, str], axis: ClassAxis
) -> DataFrame:
    """Count ``pixels`` by ``keys`` and sequence of classes across layers.

    ``layers`` maps each output column of axis positions to its source chip column.
    """
    keys, lookup, shape = (
        list(keys),
        build_position_lookup(axis),
        (len(axis) + 1,) * len(layers),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(
                len(batch) * CHIP_SIZE**2, np.min_scalar_type(np.prod(shape) + 256)
            )
            for column, base in zip(layers.values(), shape, strict=True):
                codes = codes * base + chip_positions(batch[column], lookup)
            sorted_codes = np.sort(codes.reshape(len(batch), CHIP_SIZE**2)).ravel()
            is_run_start = np.ones(len(sorted_codes), bool)
            is_run_start[1:] = sorted_codes[1:] != sorted_codes[:-1]
            is_run_start[:: CHIP_SIZE**2] = True
            starts = np.flatnonzero(is_run_start)
            positions = [
                p.astype(np.int32)
                for p in np.unravel_index(sorted_codes[starts], shape)
            ]
            yield pa.record_batch(
                [
                    *batch.select(keys).take(starts // CHIP_SIZE**2).columns,
                    *positions,
                    np.diff(starts, append=len(sorted_codes)),
                ],
                names=[*keys, *layers, "pixels"],
            )

    schema = stacks.select(*keys).schema
    for name in layers:
        schema.add(name, "integer")
    return (
        stacks.select(*keys, *layers.values())
        .mapInArrow(count_partition, schema.add("pixels", "long"))
        .where(F.array_min(F.array(*layers)) > 0)
        .groupBy(*keys, *layers)
        .agg(F.sum("pixels").alias("pixels"))
    )


def rat_from_pixels(chips: DataFrame, legend: Legend) -> DataFrame:
    """Build raster attribute tables from pixels, using each class pair's lowest code, if any."""
    layers = {"from_ord": "early", "to_ord": "late"}
    codes = legend.for_join(
        legend.codes.groupBy(*CLASS_PAIR_KEYS).agg(F.min("code").alias("code"))
    )
    return (
        count_sequences(chip_pairs(chips), RASTER_KEYS, layers, legend.axis)
        .join(codes, CLASS_PAIR_KEYS, "left")
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "code",
            F.col("pixels").alias("pixel_count"),
        )
    )


def _stack_layers(chips: DataFrame, keys: Sequence[str], **layers: Column) -> DataFrame:
    """Pivot pixel arrays into one column per layer, grouped by ``keys`` and chip.

    Each condition in ``layers`` should match a single map. Chips missing any layer are dropped.
    """
    layer_cols = [
        F.first(F.when(condition, F.col("pixels")), ignorenulls=True).alias(name)
        for name, condition in layers.items()
    ]
    matching_chips = chips.where(reduce(or_, layers.values()))
    return (
        matching_chips.groupBy(*keys, *CHIP_KEYS)
        .agg(*layer_cols)
        .dropna(subset=list(layers))
    )


def edition_agreement(chips: DataFrame, axis: ClassAxis) -> DataFrame:
    """Cross-tabulate the two editions' classes of the same pixels in the same year."""
    keys = ["unit_id", "map_year"]
    edition = F.col("edition")
    stacks = _stack_layers(
        chips, keys, old=edition == OLD_EDITION, new=edition == NEW_EDITION
    )
    map_window = Window.partitionBy(*keys)
    matching_pixels = F.sum(F.when(is_change(), 0).otherwise(F.col("pixels"))).over(
        map_window
    )
    return (
        count_sequences(stacks, keys, {"from_ord": "old", "to_ord": "new"}, axis)
        .repartition(*keys)
        .select(
            *keys,
            axis.label("from_ord").alias("old_class"),
            axis.label("to_ord").alias("new_class"),
            "pixels",
            pixel_share(*keys, "from_ord").alias("old_share"),
            (matching_pixels / F.sum("pixels").over(map_window)).alias("agreement"),
        )
    )


def pixel_trajectories(
    chips: DataFrame,
    years: DataFrame,
    axis: ClassAxis,
    edition: str = NEW_EDITION,
    pixel_area_m2: float = 1.0,
) -> DataFrame:
    """Classify trajectories over a county's three dates to separate persistent change from reversals."""
    chips = chips.where(F.col("edition") == edition)
    joined = balanced_join(
        chips, years.where(years_in_order()), ["unit_id"], spread_by=CHIP_KEYS
    )
    stacks = _stack_layers(
        joined, ["unit_id"], **{t: F.col("map_year") == F.col(t) for t in YEAR_COLUMNS}
    )
    t1, t2, t3 = map(F.col, YEAR_COLUMNS)
    kind = (
        F.when((t1 == t2) & (t2 == t3), "stable")
        .when(t2 == t3, "early_change")
        .when(t1 == t2, "late_change")
        .when(t1 == t3, "flip_back")
        .otherwise("changed_twice")
    )
    return count_sequences(
        stacks, ["unit_id"], {t: t for t in YEAR_COLUMNS}, axis
    ).select(
        "unit_id",
        *[axis.label(t).alias(f"{t}_class") for t in YEAR_COLUMNS],
        kind.alias("kind"),
        "pixels",
        pixels_to_acres(F.col("pixels"), pixel_area_m2).alias("acres"),
    )


def changed_pixels(pairs: DataFrame, axis: ClassAxis) -> DataFrame:
    """Explode ``chip_pairs`` into changed pixels, each with its class pair, ``x``, ``y`` and ``index``."""
    index = F.col("index")
    late_value = F.col("late")[index]
    return (
        pairs.where(F.col("early") != F.col("late"))
        .select("*", F.posexplode("early").alias("index", "before"))
        .where(F.col("before") != late_value)
        .withColumns(
            {
                "from_ord": pixel_position(F.col("before"), axis),
                "to_ord": pixel_position(late_value, axis),
                "x": F.col("chip_x").cast("bigint") * CHIP_SIZE + index % CHIP_SIZE,
                "y": F.col("chip_y").cast("bigint") * CHIP_SIZE
                + F.floor(index / CHIP_SIZE),
            }
        )
        .where(is_change())
    )


def isolated_change(chips: DataFrame, axis: ClassAxis) -> DataFrame:
    """Count the pixels of each transition that have no neighbor with the same transition.

    Neighbors within a chip are looked up in its arrays. Only border pixels need a shuffle: each
    emits a marker row for every adjacent coordinate outside its chip.
    """
    index = F.col("index")
    column = index % CHIP_SIZE
    row = F.floor(index / CHIP_SIZE)
    matches, neighbor_markers = [], []
    for dx, dy in NEIGHBOR_OFFSETS:
        in_chip = (column + dx).between(0, CHIP_SIZE - 1) & (row + dy).between(
            0, CHIP_SIZE - 1
        )
        neighbor_index = index + (dy * CHIP_SIZE + dx)
        same_class = [
            F.get(layer, neighbor_index) == F.get(layer, index)
            for layer in ("early", "late")
        ]
        matches.append(in_chip & same_class[0] & same_class[1])
        neighbor_markers.append(F.when(~in_chip, make_struct(dx=dx, dy=dy, own=0)))
    on_border = column.isin(0, CHIP_SIZE - 1) | row.isin(0, CHIP_SIZE - 1)
    self_marker = make_struct(dx=0, dy=0, own=1)
    markers = F.when(on_border, F.array(self_marker, *neighbor_markers)).otherwise(
        F.array(self_marker)
    )
    self_flag = F.col("own")
    isolated_in_chip = F.col("alone")
    # Pixels resolved within their chip get null coordinates, so they aggregate into a single row.
    needs_border_check = (self_flag == 0) | (isolated_in_chip & on_border)
    location_keys = [
        F.when(needs_border_check, F.col(a) + F.col(f"d{a}")).alias(f"at_{a}")
        for a in "xy"
    ]
    isolated_count = sum_or_zero("alone", ~F.col("touched"))
    return (
        changed_pixels(chip_pairs(chips), axis)
        .select(
            *RASTER_KEYS,
            *CLASS_PAIR_KEYS,
            "index",
            "x",
            "y",
            (~reduce(or_, matches)).alias("alone"),
        )
        .select("*", F.inline(markers))
        .where(self_flag.isNotNull())
        .groupBy(*RASTER_KEYS, *CLASS_PAIR_KEYS, *location_keys)
        .agg(
            F.sum(self_flag).alias("pixels"),
            sum_or_zero(self_flag, isolated_in_chip).alias("alone"),
            F.bool_or(self_flag == 0).alias("touched"),
        )
        .groupBy(*RASTER_KEYS, *axis.pair_labels())
        .agg(
            F.sum("pixels").alias("pixels"),
            isolated_count.alias("isolated_pixels"),
            (isolated_count / F.sum("pixels")).alias("isolated_share"),
        )
    )


def sample_review_points(
    chips: DataFrame, legend: Legend, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of pixels for each raster and flagged transition.

    Pixels are ranked by a seeded hash of their location, so the sample is deterministic regardless
    of row order or task retries.
    """
    stratum_keys = [*RASTER_KEYS, *CLASS_PAIR_KEYS]
    flagged_pixels = materialize(
        changed_pixels(chip_pairs(chips), legend.axis)
        .join(legend.rules, CLASS_PAIR_KEYS)
        .select(*stratum_keys, "severity", "x", "y")
    )
    stratum_sizes = flagged_pixels.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_pixels")
    )
    sample_hash = F.xxhash64(F.lit(seed), *stratum_keys, "x", "y")
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash, "y", "x")
    )
    return (
        flagged_pixels.withColumn("pick_no", sample_rank)
        .where(F.col("pick_no") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(
            *RASTER_KEYS,
            *legend.axis.pair_labels(),
            "pick_no",
            "severity",
            "stratum_pixels",
            "x",
            "y",
        )
    )
