"""Correction of pixels with invalid transitions.

An invalid transition means the pixel is misclassified at one of its two dates. Three sources vote
on the class at each date: neighboring pixels, the same pixel at other dates, and the same pixel in
other editions. Among the single changes that resolve the invalid transition, the one with the
largest gain in support over the current class is proposed.

All maps of a chip are stacked once, each with a one-pixel halo from the adjacent chips, so voting
runs entirely within a task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.functions.arrays import make_struct
from covershift.functions.labels import INVALID
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.operators.pixels import (
    CHIP_KEYS,
    CHIP_SIZE,
    MAP_KEYS,
    NEIGHBOR_OFFSETS,
    chip_pairs,
    chip_coordinates,
    chip_positions,
    count_sequences,
    map_periods,
    build_position_lookup,
)
from covershift.operators.skew import balanced_join
from covershift.schemas import CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.session import materialize

# Another edition is an independent observation of the same pixel and date, so it outweighs half of
# the neighbors. Another date is weaker evidence, because land cover changes over time.
VOTE_WEIGHTS = {"neighbor": 1, "other_date": 2, "other_edition": 5}

_STACKS_PER_BATCH = 128
_PADDED_CHIP_SIZE = CHIP_SIZE + 2
_CHIP_OFFSETS = [(0, 0), *NEIGHBOR_OFFSETS]
_NEIGHBOR_INDEX_OFFSETS = np.array(
    [dy * _PADDED_CHIP_SIZE + dx for dx, dy in NEIGHBOR_OFFSETS]
)
_PROPOSALS_SCHEMA = (
    "unit_id string, chip_x int, chip_y int, edition string, early_year int, late_year int, "
    "index bigint, from_ord int, to_ord int, fix_year int, candidate bigint, confidence double, "
) + ", ".join(f"{source}_votes int" for source in VOTE_WEIGHTS)


def _halo_indices(dx: int, dy: int) -> tuple[np.ndarray, np.ndarray]:
    """Return source and target indices of pixels copied to the padded chip at offset (dx, dy)."""
    y, x = np.divmod(np.arange(CHIP_SIZE**2), CHIP_SIZE)
    x = x + 1 - dx * CHIP_SIZE
    y = y + 1 - dy * CHIP_SIZE
    source_idx = np.flatnonzero(
        (0 <= x) & (x < _PADDED_CHIP_SIZE) & (0 <= y) & (y < _PADDED_CHIP_SIZE)
    )
    return source_idx, (y * _PADDED_CHIP_SIZE + x)[source_idx]


_HALO_INDICES = [_halo_indices(*offset) for offset in _CHIP_OFFSETS]


def _build_chip_stacks(chips: DataFrame) -> DataFrame:
    """Collect the interior and halo pixels of all maps into ``parts`` for each chip location."""

    def build_part(offset_idx: int) -> Column:
        source_idx = F.from_json(
            F.lit(str(_HALO_INDICES[offset_idx][0].tolist())), "array<int>"
        )
        pixels = (
            F.transform(source_idx, lambda i: F.col("pixels")[i])
            if offset_idx
            else F.col("pixels")
        )
        return make_struct(
            dx=_CHIP_OFFSETS[offset_idx][0],
            dy=_CHIP_OFFSETS[offset_idx][1],
            step=offset_idx,
            seen=pixels,
        )

    stack_keys = ["unit_id", *CHIP_KEYS]
    periods = materialize(
        map_periods(chips).withColumnRenamed("early_year", "map_year")
    )
    parts = F.collect_list(F.struct("edition", "map_year", "late_year", "step", "seen"))
    return (
        balanced_join(chips, periods, MAP_KEYS, CHIP_KEYS, "left")
        .select(
            *MAP_KEYS,
            "late_year",
            *CHIP_KEYS,
            F.inline(F.array(*map(build_part, range(len(_CHIP_OFFSETS))))),
        )
        .withColumns(
            {f"chip_{axis}": F.try_add(f"chip_{axis}", f"d{axis}") for axis in "xy"}
        )
        .repartition(*stack_keys)
        .groupBy(*stack_keys)
        .agg(parts.alias("parts"))
    )


class _Layers(NamedTuple):
    """A batch of map layers and their pixel ``classes``, sorted by stack, edition and year."""

    stack: np.ndarray
    edition: np.ndarray
    year: np.ndarray
    next_year: np.ndarray
    classes: np.ndarray
    edition_names: pa.Array

    @classmethod
    def of(cls, stacks: pa.ListArray, position_lookup: np.ndarray) -> "_Layers":
        editions, years, next_years, offset_indices, part_pixels = (
            stacks.flatten().flatten()
        )
        editions = editions.dictionary_encode()
        keys = np.column_stack([stacks.value_parent_indices(), editions.indices, years])
        keys, first_idx, layer_idx = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        classes = np.zeros((len(keys), _PADDED_CHIP_SIZE**2), np.uint8)
        for offset_idx, (_, padded_idx) in enumerate(_HALO_INDICES):
            part_idx = np.flatnonzero(offset_indices.to_numpy() == offset_idx)
            pixels = chip_positions(
                part_pixels.take(part_idx), position_lookup
            ).reshape(-1, len(padded_idx))
            classes[layer_idx.reshape(-1, 1)[part_idx], padded_idx] = pixels
        next_year = next_years.to_numpy(zero_copy_only=False)[first_idx]
        return cls(*keys.astype(np.int32).T, next_year, classes, editions.dictionary)


def _tally_votes(
    layers: _Layers,
    layer_idx: np.ndarray,
    padded_idx: np.ndarray,
    neighbor_classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vote counts by pixel, class and source, and each pixel's previous and next class."""
    rows = np.arange(len(layer_idx))
    votes = np.zeros(
        (len(layer_idx), int(layers.classes.max()) + 1, len(VOTE_WEIGHTS)), np.int32
    )
    np.add.at(votes, (rows[:, None], neighbor_classes, 0), 1)
    prev_class, next_class = np.zeros((2, len(layer_idx)), np.uint8)
    start, end = (
        np.searchsorted(layers.stack, layers.stack[layer_idx], side)
        for side in ("left", "right")
    )
    for depth in range((end - start).max()):
        other_idx = np.minimum(start + depth, end - 1)
        other_class = layers.classes[other_idx, padded_idx] * (start + depth < end)
        is_same_edition = layers.edition[other_idx] == layers.edition[layer_idx]
        year_diff = layers.year[other_idx] - layers.year[layer_idx]
        votes[rows, other_class, 1] += is_same_edition & (year_diff != 0)
        votes[rows, other_class, 2] += ~is_same_edition & (year_diff == 0)
        prev_class = np.where(
            is_same_edition & (year_diff < 0) & (other_class > 0),
            other_class,
            prev_class,
        )
        next_class = np.where(
            is_same_edition & (year_diff > 0) & (next_class == 0),
            other_class,
            next_class,
        )
    votes[:, 0] = 0
    return votes, prev_class, next_class


def _select_best_corrections(
    stacks: pa.RecordBatch, position_lookup: np.ndarray, is_invalid: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the best correction for each invalid pixel in a batch from ``_build_chip_stacks``."""
    layers = _Layers.of(stacks["parts"], position_lookup)
    stack, edition, year, next_year, classes, edition_names = layers
    interior = _HALO_INDICES[0][1]
    is_same_series = (np.diff(stack) == 0) & (np.diff(edition) == 0)
    starts = np.flatnonzero(is_same_series & (year[1:] == next_year[:-1]))
    period_idx, pixel_idx = np.nonzero(
        is_invalid[classes[starts][:, interior], classes[starts + 1][:, interior]]
    )
    if not len(pixel_idx):
        return
    early_idx = starts[period_idx]
    padded_idx = interior[pixel_idx]
    rows = np.arange(len(pixel_idx))
    neighborhoods = [
        classes[
            early_idx[:, None] + date, padded_idx[:, None] + _NEIGHBOR_INDEX_OFFSETS
        ]
        for date in (0, 1)
    ]
    # Exclude invalid neighbors from the vote so that a cluster of errors cannot reinforce itself.
    valid_mask = ~is_invalid[neighborhoods[0], neighborhoods[1]]
    scores_by_date = []
    for date, neighbors in enumerate(neighborhoods):
        votes, prev_class, next_class = _tally_votes(
            layers, early_idx + date, padded_idx, neighbors * valid_mask
        )
        support = votes @ list(VOTE_WEIGHTS.values())
        candidates = np.arange(votes.shape[1])
        violations = (
            is_invalid[prev_class[:, None], candidates],
            is_invalid[candidates, next_class[:, None]],
        )
        fixes_transition = (support > 0) & ~violations[1 - date]
        keeps_adjacent_valid = ~violations[date]
        gain = support - support[rows, classes[early_idx + date, padded_idx]][:, None]
        scores_by_date.append(
            (
                votes,
                support / support.sum(axis=1, keepdims=True),
                gain,
                keeps_adjacent_valid,
                fixes_transition,
            )
        )
    votes, confidence, *sort_keys = (
        np.concatenate(arrays, axis=1) for arrays in zip(*scores_by_date)
    )
    # The last sort key is the primary one. Ties go to the late date, then to the higher class.
    best_idx = np.lexsort([confidence, *sort_keys])[:, -1]
    date, candidate = np.divmod(best_idx, len(candidates))
    columns = [
        *stacks.select(["unit_id", *CHIP_KEYS]).take(stack[early_idx]).columns,
        edition_names.take(edition[early_idx]),
        *(year[early_idx], year[early_idx + 1], pixel_idx),
        *(
            classes[layer_idx, padded_idx].astype(np.int32)
            for layer_idx in (early_idx, early_idx + 1)
        ),
        *(
            year[early_idx + date],
            candidate,
            confidence[rows, best_idx],
            *votes[rows, best_idx].T,
        ),
    ]
    yield pa.record_batch(
        columns, [field.split()[0] for field in _PROPOSALS_SCHEMA.split(",")]
    )


def _invalid_pairs(legend: Legend) -> list[tuple[int, int]]:
    invalid_transitions = legend.rules.where(
        is_change() & (F.col("severity") == INVALID)
    )
    return [
        tuple(pair) for pair in invalid_transitions.select(*CLASS_PAIR_KEYS).collect()
    ]


def propose_corrections(chips: DataFrame, legend: Legend) -> DataFrame:
    """Propose one correction per invalid pixel, with its ``fix_year``, new class and vote counts.

    ``confidence`` is the proposed class's share of all weighted votes on that date. A correction
    that keeps the adjacent period valid is preferred to any that does not.
    """
    axis = legend.axis
    position_lookup = build_position_lookup(axis)
    is_invalid = np.zeros((len(axis) + 1,) * 2, bool)
    for pair in _invalid_pairs(legend):
        is_invalid[pair] = True

    def generate_proposals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _STACKS_PER_BATCH):
                yield from _select_best_corrections(
                    batch.slice(start, _STACKS_PER_BATCH), position_lookup, is_invalid
                )

    pixel_idx = F.col("index")
    is_early = F.col("fix_year") == F.col("early_year")
    return (
        _build_chip_stacks(chips)
        .mapInArrow(generate_proposals, _PROPOSALS_SCHEMA)
        .withColumn(
            "current", F.when(is_early, F.col("from_ord")).otherwise(F.col("to_ord"))
        )
        .withColumn("candidate", F.col("candidate").cast("int"))
        .select(
            *RASTER_KEYS,
            (F.col("chip_x").cast("bigint") * CHIP_SIZE + pixel_idx % CHIP_SIZE).alias(
                "x"
            ),
            (
                F.col("chip_y").cast("bigint") * CHIP_SIZE
                + F.floor(pixel_idx / CHIP_SIZE)
            ).alias("y"),
            *axis.pair_labels(),
            "fix_year",
            axis.label("current").alias("mapped_class"),
            axis.label("candidate").alias("proposed_class"),
            "confidence",
            *[f"{source}_votes" for source in VOTE_WEIGHTS],
        )
    )


def resolve_proposal_conflicts(proposals: DataFrame) -> DataFrame:
    """Deduplicate proposals to one ``old_class`` and ``new_class`` per map pixel.

    If two periods propose a correction for the same pixel, keep the one with higher confidence,
    breaking ties in favor of the earlier period.
    """
    sort_key = F.struct(
        -F.col("confidence"), "early_year", "confidence", "proposed_class"
    )
    return (
        proposals.withColumnsRenamed(
            {"fix_year": "map_year", "mapped_class": "old_class"}
        )
        .groupBy(*MAP_KEYS, "x", "y", "old_class")
        .agg(F.min(sort_key).alias("best"))
        .select("*", F.col("best.proposed_class").alias("new_class"), "best.confidence")
        .drop("best")
    )


def corrected_chips(
    chips: DataFrame, corrections: DataFrame, axis: ClassAxis
) -> DataFrame:
    """Return all ``chips`` with each ``new_class`` from ``resolve_proposal_conflicts`` applied."""
    position = F.array_position(F.lit(list(axis.labels)), F.col("new_class")).cast(
        "int"
    )
    pixel_value = F.element_at(F.lit(list(axis.pixel_values)), position).cast("tinyint")
    chip_changes = (
        corrections.select(*MAP_KEYS, *chip_coordinates(), pixel_value.alias("value"))
        .groupBy(*MAP_KEYS, *CHIP_KEYS)
        .agg(F.collect_list(F.struct("index", "value")).alias("changes"))
    )

    @F.arrow_udf("array<tinyint>")
    def patch_pixels(pixels: pa.Array, changes: pa.Array) -> pa.Array:
        offsets = pixels.offsets.to_numpy()
        values = pixels.values.to_numpy(zero_copy_only=False, writable=True)
        pixel_idx, new_values = (
            field.to_numpy() for field in changes.flatten().flatten()
        )
        values[offsets[changes.value_parent_indices().to_numpy()] + pixel_idx] = (
            new_values
        )
        return pa.ListArray.from_arrays(offsets, values)

    joined = chips.join(chip_changes, [*MAP_KEYS, *CHIP_KEYS], "left")
    return joined.withColumn("pixels", patch_pixels("pixels", "changes")).select(
        *chips.columns
    )


def correction_summary(
    chips: DataFrame, corrected_chips: DataFrame, legend: Legend
) -> DataFrame:
    """Count changed and invalid pixels per raster, before and after correction."""
    axis = legend.axis
    join_keys = [*MAP_KEYS, *CHIP_KEYS]
    invalid_slots = [
        axis.slot(F.lit(early), F.lit(late)) for early, late in _invalid_pairs(legend)
    ]
    joined = (
        chips.select(*join_keys, F.col("pixels").alias("before"))
        .join(
            corrected_chips.select(*join_keys, F.col("pixels").alias("after")),
            join_keys,
        )
        .select(*join_keys, F.struct("before", "after").alias("pixels"))
    )
    layers = [
        f"{date}_{stage}" for date in ("early", "late") for stage in ("before", "after")
    ]
    stacks = chip_pairs(joined).withColumns(
        {name: F.col(name.replace("_", ".")) for name in layers}
    )
    counts = count_sequences(stacks, RASTER_KEYS, {name: name for name in layers}, axis)

    def build_aggregates(stage: str) -> list[Column]:
        early = F.col(f"early_{stage}")
        late = F.col(f"late_{stage}")
        return [
            sum_or_zero("pixels", early != late).alias(f"changed_{stage}"),
            sum_or_zero("pixels", axis.slot(early, late).isin(invalid_slots)).alias(
                f"invalid_{stage}"
            ),
        ]

    is_corrected = [
        F.col(f"{date}_before") != F.col(f"{date}_after") for date in ("early", "late")
    ]
    return counts.groupBy(*RASTER_KEYS).agg(
        F.sum("pixels").alias("counted_pixels"),
        *build_aggregates("before"),
        sum_or_zero("pixels", is_corrected[0] | is_corrected[1]).alias(
            "corrected_pixels"
        ),
        *build_aggregates("after"),
    )
