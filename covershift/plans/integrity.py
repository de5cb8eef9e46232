"""Data quality checks that deliveries are complete, consistent and match the configuration."""

from pyspark.sql import DataFrame, SparkSession

from covershift.operators import accounting, totals
from covershift.plans.inputs import Inputs
from covershift.plans.intake import LOOKUP_FOLDER
from covershift.settings import Measures
from covershift.sources import dbase, spreadsheets


def area_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a breakdown of each raster's pixels, including those excluded from the reports."""
    inputs = Inputs(spark, data_dir)
    return accounting.area_accounting(inputs["rat_rows"], inputs.legend)


def unusable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in use that need fixing because the lookup or class list cannot resolve them."""
    inputs = Inputs(spark, data_dir)
    return accounting.unusable_codes(inputs["rat_rows"], inputs.legend)


def shared_label_gap(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Compute how much area the matrices understate by averaging codes that share a class pair."""
    inputs = Inputs(spark, data_dir)
    return accounting.shared_label_gap(
        inputs["rat_rows"], inputs.legend, measures.pixel_area_m2
    )


def middle_year_consistency(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Check that consecutive periods agree on each class's area in their shared year."""
    per_raster = Inputs(spark, data_dir).period_totals()
    return totals.middle_year_consistency(
        per_raster, pixel_area_m2=measures.pixel_area_m2
    )


def tile_coverage(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Find tile deliveries that are missing, unexpected, or cover too little or too much area."""
    inputs = Inputs(spark, data_dir)
    rows = inputs["rat_rows"]
    tiles = inputs["map_tiles"]
    years = inputs["mapped_years"]
    return accounting.tile_coverage(
        rows, tiles, years, pixel_area_m2=measures.pixel_area_m2
    )


def reconcile_files_with_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each county-wide attribute file with the sum of the county's tiles."""
    inputs = Inputs(spark, data_dir)
    records = dbase.read_rats(dbase.parse_dbf_files(inputs["rat_files"]))
    return accounting.reconcile(records, inputs["rat_rows"])


def lookup_drift(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Report how each submitted lookup differs from the approved one, and the area affected."""
    inputs = Inputs(spark, data_dir)
    submitted = spreadsheets.read_lookup(inputs.csv_files(LOOKUP_FOLDER))
    return accounting.lookup_drift(
        submitted, inputs["rat_rows"], inputs.legend, measures.pixel_area_m2
    )
