"""Backfill each monitor from a data folder's historical data and return its final table.

The data is replayed in several micro-batches. Rerunning a job with the same ``out_dir`` resumes
from its checkpoint, and is a no-op if the backfill has already completed.
"""

from pyspark.sql import DataFrame, SparkSession

from covershift.plans.inputs import Inputs
from covershift.session import resolve_output_folder
from covershift.settings import Measures
from covershift.streaming import monitors


def stream_change_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Incrementally update each raster's change cells and flags as tile rows arrive."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    rows = inputs.replay("rat_rows", output_path)
    return (
        monitors.change_cells(rows, inputs.legend, output_path, measures)
        .catch_up()
        .where("acres > 0")
    )


def stream_invalid_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Emit an alert when a tile arrives with an invalid transition, ignoring redeliveries."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    rows = inputs.replay("rat_rows", output_path)
    return monitors.invalid_alerts(
        rows, inputs.legend, output_path, measures.pixel_area_m2
    ).catch_up()


def stream_daily_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track daily mapping output and the share that is suspicious, per state and edition."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    rows = inputs.replay("rat_rows", output_path)
    return monitors.daily_deliveries(rows, inputs.legend, output_path).catch_up()


def stream_county_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report when all of a county's tiles have arrived and it is ready for review."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    rows = inputs.replay("rat_rows", output_path)
    tiles = inputs["map_tiles"]
    years = inputs["mapped_years"]
    return monitors.county_readiness(rows, tiles, years, output_path).catch_up()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each county's tile deliveries so that each session can be reviewed once."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    rows = inputs.replay("rat_rows", output_path)
    return monitors.delivery_sessions(rows, output_path).catch_up()


def stream_rat_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update corrected rows, handling late, duplicate and out-of-order fixes."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    fixes = inputs.replay("rat_fixes", output_path)
    return monitors.corrected_rows(fixes, output_path).catch_up()


def stream_fix_turnaround(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the fix turnaround time for each confirmed error, and which errors remain open."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    reviews = inputs.replay("flag_reviews", output_path)
    fixes = inputs.replay("rat_fixes", output_path)
    return monitors.fix_turnaround(reviews, fixes, output_path).catch_up()


def stream_rat_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Validate each attribute table as it arrives and quarantine unreadable files."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    files = inputs.replay("rat_files", output_path)
    return monitors.checked_files(
        files, inputs.legend, output_path, measures
    ).catch_up()
