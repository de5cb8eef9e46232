"""Group flagged changes into connected components: pixel patches and tile regions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.operators.components import (
    find_component_roots,
    cell_edge_keys,
    with_components,
)
from covershift.operators.flags import ONE_ACRE_PIXELS
from covershift.operators.legend import Legend, is_change
from covershift.operators.pixels import (
    CHIP_KEYS,
    CHIP_SIZE,
    chip_pairs,
    chip_positions,
    build_position_lookup,
)
from covershift.schemas import DELIVERY_KEYS, CLASS_PAIR_KEYS, RASTER_KEYS

_PIECE_MEASURES = [
    *CLASS_PAIR_KEYS,
    "pixels",
    "anchor_x",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
]


def tile_regions(
    df: DataFrame, tiles: DataFrame, legend: Legend, min_pixels: int = ONE_ACRE_PIXELS
) -> DataFrame:
    """Group each raster's tiles with at least ``min_pixels`` flagged pixels into edge-connected regions."""
    flagged_tiles = (
        df.join(legend.ruled_codes, "code", "left_semi")
        .groupBy(*DELIVERY_KEYS)
        .agg(F.sum("pixel_count").alias("pixels"))
        .where(F.col("pixels") >= min_pixels)
        .join(tiles.drop("area_m2"), ["tile_id", "unit_id"])
        .withColumn("seams", cell_edge_keys(F.col("tile_x"), F.col("tile_y")))
    )
    extent = [
        agg_func(f"tile_{axis}").alias(f"{agg_func.__name__}_{axis}")
        for axis in "xy"
        for agg_func in (F.min, F.max)
    ]
    return (
        with_components(flagged_tiles, RASTER_KEYS)
        .groupBy(*RASTER_KEYS, "component")
        .agg(
            F.min("tile_id").alias("region_id"),
            F.count("*").alias("n_tiles"),
            F.sum("pixels").alias("pixels"),
            *extent,
        )
        .drop("component")
    )


def _label_chips(
    batch: pa.RecordBatch, lookup: np.ndarray, rule_mask: np.ndarray
) -> pa.RecordBatch:
    """Find the connected components of flagged pixels in each chip, in chip-local coordinates.

    ``border`` lists the indices of a component's pixels that lie on the chip border.
    """
    early, late = (chip_positions(batch[layer], lookup) for layer in ("early", "late"))
    cells = np.flatnonzero(early != late)
    cells = cells[rule_mask[early[cells], late[cells]]]
    x = cells % CHIP_SIZE
    y = cells // CHIP_SIZE % CHIP_SIZE
    edges = []
    for coord, stride in ((x, 1), (y, CHIP_SIZE)):
        src = cells[coord < CHIP_SIZE - 1]
        src = src[
            (early[src] == early[src + stride]) & (late[src] == late[src + stride])
        ]
        edges.append(np.searchsorted(cells, [src, src + stride]))
    roots = find_component_roots(len(cells), *np.hstack(edges))
    order = np.argsort(roots, kind="stable")
    cells, x, y = cells[order], x[order], y[order]
    starts = np.flatnonzero(np.diff(roots[order], prepend=-1))
    anchors = cells[starts]
    measures = [
        early[anchors],
        late[anchors],
        np.diff(starts, append=len(cells)),
        x[starts],
        np.minimum.reduceat(x, starts),
        np.maximum.reduceat(x, starts),
        y[starts],
        np.maximum.reduceat(y, starts),
    ]
    border_indices = np.flatnonzero(
        np.isin(x, (0, CHIP_SIZE - 1)) | np.isin(y, (0, CHIP_SIZE - 1))
    )
    border = pa.ListArray.from_arrays(
        np.searchsorted(border_indices, np.append(starts, len(cells))).astype(np.int32),
        (cells[border_indices] % CHIP_SIZE**2).astype(np.int32),
    )
    keys = batch.drop_columns(["early", "late"]).take(anchors // CHIP_SIZE**2)
    return pa.record_batch(
        [*keys.columns, *[measure.astype(np.int32) for measure in measures], border],
        names=[*keys.column_names, *_PIECE_MEASURES, "border"],
    )


def _patch_pieces(chips: DataFrame, legend: Legend) -> DataFrame:
    """Return per-chip patch fragments, with the edge keys (``seams``) that join them across chips."""
    lookup = build_position_lookup(legend.axis)
    rule_mask = np.zeros((len(legend.axis) + 1,) * 2, bool)
    for from_ord, to_ord in (
        legend.rules.where(is_change()).select(*CLASS_PAIR_KEYS).collect()
    ):
        rule_mask[from_ord, to_ord] = True

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_label_chips(batch, lookup, rule_mask) for batch in batches)

    pairs = chip_pairs(chips)
    schema = pairs.drop("early", "late").schema.toDDL()
    schema += (
        "".join(f", {name} int" for name in _PIECE_MEASURES) + ", border array<int>"
    )
    origin = {axis: F.col(f"chip_{axis}").cast("bigint") * CHIP_SIZE for axis in "xy"}
    edges = F.transform(
        "border",
        lambda i: cell_edge_keys(
            origin["x"] + i % CHIP_SIZE, origin["y"] + F.floor(i / CHIP_SIZE)
        ),
    )
    border_edges = F.filter(
        F.flatten(edges),
        lambda edge: ((edge.x + 1) % (2 * CHIP_SIZE) == 0)
        | ((edge.y + 1) % (2 * CHIP_SIZE) == 0),
    )
    global_coords = {
        name: origin[name[-1]] + F.col(name) for name in _PIECE_MEASURES[3:]
    }
    pieces = pairs.mapInArrow(label_partition, schema)
    return pieces.withColumns({**global_coords, "seams": border_edges}).drop(
        *CHIP_KEYS, "border"
    )


def flagged_patches(chips: DataFrame, legend: Legend) -> DataFrame:
    """Find edge-connected patches of pixels with the same flagged transition, across chips.

    A patch is identified by its first pixel in row-major order: ``min_y`` and ``anchor_x``.
    """
    group_keys = [*RASTER_KEYS, *CLASS_PAIR_KEYS]
    anchor = F.min(make_struct(min_y=F.col("min_y"), anchor_x=F.col("anchor_x")))
    return (
        with_components(_patch_pieces(chips, legend), group_keys, piece_size=CHIP_SIZE)
        .groupBy(*group_keys, "component")
        .agg(
            anchor.alias("anchor"),
            F.sum("pixels").alias("pixels"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
            F.max("max_y").alias("max_y"),
        )
        .join(legend.rules, CLASS_PAIR_KEYS)
        .select(
            *RASTER_KEYS,
            "anchor.*",
            *legend.axis.pair_labels(),
            *["severity", "pixels", "min_x", "max_x", "max_y"],
        )
    )
