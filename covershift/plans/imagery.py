"""Batch jobs that process the classified pixels of the review areas."""

from pyspark.sql import DataFrame, SparkSession

from covershift.operators import accuracy, corrections, pixels, regions
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.settings import Measures


def rat_from_pixels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write attribute tables by counting transitions between consecutive dates."""
    inputs = Inputs(spark, data_dir)
    chips = inputs["cover_chips"]
    counts = pixels.rat_from_pixels(chips, inputs.legend)
    return (
        Outputs(spark, out_dir)["pixel_counts"].replace(counts, covering=chips).read()
    )


def edition_pixel_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the editions pixel by pixel to find reclassifications in the years both map."""
    inputs = Inputs(spark, data_dir)
    return pixels.edition_agreement(inputs["cover_chips"], inputs.legend.axis)


def pixel_trajectories(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Track pixels across all three dates to distinguish persistent from transient change."""
    inputs = Inputs(spark, data_dir)
    chips = inputs["cover_chips"]
    years = inputs["mapped_years"]
    axis = inputs.legend.axis
    return pixels.pixel_trajectories(
        chips, years, axis, pixel_area_m2=measures.pixel_area_m2
    )


def isolated_change_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each transition is single-pixel speckle."""
    inputs = Inputs(spark, data_dir)
    return pixels.isolated_change(inputs["cover_chips"], inputs.legend.axis)


def flagged_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged pixels into connected patches, with size and extent, for visual inspection."""
    inputs = Inputs(spark, data_dir)
    return regions.flagged_patches(inputs["cover_chips"], inputs.legend)


def review_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random pixels per flagged transition to check against imagery."""
    inputs = Inputs(spark, data_dir)
    return pixels.sample_review_points(inputs["cover_chips"], inputs.legend)


def propose_pixel_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the best date and class correction for each pixel with an invalid transition."""
    inputs = Inputs(spark, data_dir)
    return corrections.propose_corrections(inputs["cover_chips"], inputs.legend)


def apply_pixel_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the proposed corrections, write the maps and count the remaining invalid change.

    Writes all chips to ``corrected_chips``, and each updated pixel with its old and new class to
    ``corrected_pixels``. If a correction makes the adjacent period invalid, it is only counted.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    chips = inputs["cover_chips"]
    legend = inputs.legend
    updates = corrections.resolve_proposal_conflicts(
        corrections.propose_corrections(chips, legend)
    )
    updates = outputs["corrected_pixels"].overwrite(updates).read()
    corrected = corrections.corrected_chips(chips, updates, legend.axis)
    stored = outputs["corrected_chips"].overwrite(corrected).read()
    return corrections.correction_summary(chips, stored, legend)


def map_accuracy(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Compute each edition's per-class accuracy against ground truth, and error-adjusted areas."""
    inputs = Inputs(spark, data_dir)
    return accuracy.map_accuracy(
        inputs["ground_points"],
        inputs["cover_chips"],
        inputs.legend.axis,
        measures.pixel_area_m2,
    )


def ground_check_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate mapped changes against ground truth; report misclassified dates and omissions."""
    inputs = Inputs(spark, data_dir)
    return accuracy.check_transitions(
        inputs["ground_points"], inputs["cover_chips"], inputs.legend
    )
