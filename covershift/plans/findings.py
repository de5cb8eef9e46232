"""Batch jobs that report rule violations and edition differences in the change matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from covershift.functions.area import min_pixels_per_acre
from covershift.operators import editions as edition_ops
from covershift.operators import flags, outliers, regions, totals
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.schemas import EDITIONS
from covershift.settings import Measures


def flagged_transitions(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return every observed invalid or unlikely transition with its area and highlight colour."""
    inputs = Inputs(spark, data_dir)
    return flags.flagged_transitions(inputs["rat_rows"], inputs.legend, measures)


def required_fixes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Write the list of tiles with invalid transitions for the map producers to fix."""
    inputs = Inputs(spark, data_dir)
    rows = inputs["rat_rows"]
    fixes = flags.required_fixes(rows, inputs["map_tiles"], inputs.legend, measures)
    return (
        Outputs(spark, out_dir, measures)["required_fixes"]
        .replace(fixes, covering=rows)
        .read()
    )


def significant_unlikely_flags(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Identify unlikely transitions that are large for their county and need visual inspection."""
    inputs = Inputs(spark, data_dir)
    return flags.flag_significance(
        inputs.change_cells(measures), inputs.legend, measures
    )


def county_review_queue(
    spark: SparkSession,
    data_dir: str,
    measures: Measures = Measures(),
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Rank all counties by the review priority of their new edition."""
    inputs = Inputs(spark, data_dir)
    return flags.review_queue(
        inputs.change_cells(measures), inputs.legend, measures, editions
    )


def flag_hotspot_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tiles by area for each flagged transition, to prioritise review."""
    inputs = Inputs(spark, data_dir)
    return flags.hotspot_tiles(inputs["rat_rows"], inputs["map_tiles"], inputs.legend)


def persistent_flag_tiles(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Find persistent errors: tiles with an acre of one flagged transition in multiple rasters."""
    inputs = Inputs(spark, data_dir)
    min_pixels = min_pixels_per_acre(measures.pixel_area_m2)
    return flags.persistent_tiles(inputs["rat_rows"], inputs.legend, min_pixels)


def flagged_tile_regions(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Group adjacent flagged tiles, such as a bad flight line, into regions to remap together."""
    inputs = Inputs(spark, data_dir)
    min_pixels = min_pixels_per_acre(measures.pixel_area_m2)
    return regions.tile_regions(
        inputs["rat_rows"], inputs["map_tiles"], inputs.legend, min_pixels
    )


def rule_hit_summary(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Report whether each configured rule is active, how often it fires and the area affected."""
    inputs = Inputs(spark, data_dir)
    return flags.rule_hit_summary(inputs["rat_rows"], inputs.legend, measures)


def rule_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each rule flags a true mapping error, based on analyst verdicts."""
    inputs = Inputs(spark, data_dir)
    return flags.rule_error_rates(inputs["flag_reviews"], inputs.legend)


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules from rare transitions that no existing rule covers."""
    inputs = Inputs(spark, data_dir)
    return outliers.rule_candidates(inputs["rat_rows"], inputs.legend)


def transition_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties with far more of a transition than their peers, regardless of rule coverage."""
    inputs = Inputs(spark, data_dir)
    return outliers.transition_outliers(inputs["rat_rows"], inputs.legend)


def neighbor_outlier_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiles with far more change than their neighbours, a sign of seams or bad imagery."""
    inputs = Inputs(spark, data_dir)
    return outliers.neighbor_outliers(
        inputs["rat_rows"], inputs["map_tiles"], inputs.legend
    )


def reversed_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes reversed on the same tile in the next period, a sign of middle-year errors."""
    inputs = Inputs(spark, data_dir)
    return outliers.reversed_transitions(inputs["rat_rows"], inputs.legend)


def significant_differences(
    spark: SparkSession,
    data_dir: str,
    measures: Measures = Measures(),
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Return transitions whose area differs significantly between editions, largest first."""
    inputs = Inputs(spark, data_dir)
    cells = inputs.change_cells(measures)
    axis = inputs.legend.axis
    return edition_ops.significant_differences(
        cells, axis, measures.min_ratio, editions
    )


def systematic_edition_differences(
    spark: SparkSession,
    data_dir: str,
    measures: Measures = Measures(),
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Identify expected edition differences: those with the same direction in most counties."""
    inputs = Inputs(spark, data_dir)
    cells = inputs.change_cells(measures)
    return edition_ops.systematic_differences(
        cells, inputs.legend.axis, editions=editions
    )


def flags_across_editions(
    spark: SparkSession,
    data_dir: str,
    measures: Measures = Measures(),
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Report which flagged transitions the new edition resolved, kept or introduced."""
    inputs = Inputs(spark, data_dir)
    return edition_ops.flags_across_editions(
        inputs.change_cells(measures), inputs.legend, editions
    )


def edition_totals_shift(
    spark: SparkSession,
    data_dir: str,
    editions: Sequence[str] = EDITIONS,
    measures: Measures = Measures(),
) -> DataFrame:
    """Compare per-class area and total mapped area between editions."""
    raster_totals = totals.total_acres(Inputs(spark, data_dir).period_totals())
    return edition_ops.totals_shift(raster_totals, editions, measures.pixel_area_m2)


def tile_edition_disagreement(
    spark: SparkSession, data_dir: str, editions: Sequence[str] = EDITIONS
) -> DataFrame:
    """Find the tiles where the editions disagree about what changed, and by how much."""
    inputs = Inputs(spark, data_dir)
    return edition_ops.tile_disagreement(
        inputs["rat_rows"], inputs.legend, editions=editions
    )
