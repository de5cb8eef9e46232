"""Intermediate tables for tracing a reported value back to the inputs, step by step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.area import e4_to_acres, pixels_to_acres
from covershift.operators import counties, matrix, totals
from covershift.plans.inputs import Inputs
from covershift.plans.intake import YEARS_FOLDER
from covershift.schemas import CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.settings import Measures
from covershift.sources import spreadsheets


def read_unit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed record of the mapped-years sheets, with a reason for each invalid one."""
    records = spreadsheets.read_unit_years(
        Inputs(spark, data_dir).csv_files(YEARS_FOLDER)
    )
    return records.select(
        "file_path", "line_no", "unit_id", *counties.YEAR_COLUMNS, "reason"
    )


def period_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rasters expected for each county, given its mapped years."""
    return counties.period_pairs(Inputs(spark, data_dir)["mapped_years"])


def missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or empty files to request from the map producers."""
    inputs = Inputs(spark, data_dir)
    manifest = counties.rat_manifest(inputs["mapped_years"])
    return counties.missing_inputs(
        counties.check_manifest(manifest, inputs["rat_files"])
    )


def transition_cells(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return each raster's sparse cross-tabulation, before clearing the diagonal and densifying."""
    inputs = Inputs(spark, data_dir)
    cells = matrix.transition_cells(inputs.county_tables(), inputs.legend, measures)
    acres = e4_to_acres(F.col("acres_e4")).alias("acres")
    return (
        cells.dropna(subset=CLASS_PAIR_KEYS)
        .where(F.col("n_codes") > 0)
        .select(*RASTER_KEYS, *inputs.legend.axis.pair_labels(), "n_codes", acres)
    )


def densify_cells(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return each change matrix as a dense square matrix, including zeros but not margins."""
    inputs = Inputs(spark, data_dir)
    axis = inputs.legend.axis
    return matrix.order_matrix(
        matrix.densify_cells(inputs.change_cells(measures), axis), axis
    )


def net_change(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return each matrix's margins (decrease, increase and net change), with one row per class."""
    inputs = Inputs(spark, data_dir)
    return matrix.class_margins(inputs.change_cells(measures), inputs.legend.axis)


def total_change(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return the acres that changed class in each raster, the denominator for edition differences."""
    return matrix.total_change(Inputs(spark, data_dir).change_cells(measures))


def early_totals(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return the area of each class at the start of each raster's period."""
    return totals.early_totals(
        Inputs(spark, data_dir).period_totals(), measures.pixel_area_m2
    )


def late_totals(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return the area of each class at the end of each raster's period."""
    return totals.late_totals(
        Inputs(spark, data_dir).period_totals(), measures.pixel_area_m2
    )


def period_totals(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return each raster's early and late acres, per class and in total."""
    acre_columns = [
        pixels_to_acres(F.col(f"{prefix}_pixels"), measures.pixel_area_m2).alias(
            f"{prefix}_acres"
        )
        for prefix in ("early", "late")
    ]
    per_raster = totals.total_acres(Inputs(spark, data_dir).period_totals())
    return per_raster.select(*RASTER_KEYS, "land_cover", *acre_columns)


def merge_period_totals(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Return a separate totals sheet per edition, with only the classes present in that edition."""
    per_raster = totals.total_acres(Inputs(spark, data_dir).period_totals())
    return totals.merge_period_totals(per_raster, measures.pixel_area_m2)
