"""Ingestion jobs for attribute-table files, spreadsheets, review requests and tile rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.paths import RAT_SUFFIX
from covershift.operators import accounting, counties
from covershift.operators.legend import split_labels
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.session import cached, materialize
from covershift.sources import dbase, spreadsheets
from covershift.sources.folders import ArchivedFiles, InputFolders

LOOKUP_FOLDER = "lookups/"
YEARS_FOLDER = "dates/"

log = logging.getLogger(__name__)


def audit_rat_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each input file parses as an attribute table, with the reason if it fails."""
    parsed = dbase.parse_dbf_files(Inputs(spark, data_dir)["rat_files"])
    audit = materialize(
        parsed.select("file_path", "status", "n_bytes", "n_live", "n_deleted")
    )
    Outputs(spark, out_dir)["rejected_files"].replace(
        dbase.rejected_files(audit), covering=audit
    )
    return audit


def load_rat_files(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Load ``files`` in one pass, replacing their earlier records and listing rejected files.

    A file that no longer parses keeps the records from its last successful load. Returns the
    ``file_path``, ``status`` and ``raster`` of every file.
    """
    parsed = materialize(dbase.parse_dbf_files(files))
    outputs["rejected_files"].replace(dbase.rejected_files(parsed), covering=parsed)
    valid_files = parsed.where(F.col("status") == dbase.OK)
    outputs["rat_records"].replace(
        dbase.read_rats(valid_files), covering=valid_files.select("raster.*")
    )
    return parsed.select("file_path", "status", "raster")


def load_archive(files: DataFrame, outputs: Outputs) -> DataFrame:
    """``load_rat_files`` from the input folders that the table ``files`` restores."""
    archive = ArchivedFiles(files.where(F.col("file_path").endswith(RAT_SUFFIX)))
    with archive.unpacked() as folders:
        all_files = folders.read().unionByName(
            archive.unsafe(), allowMissingColumns=True
        )
        return load_rat_files(all_files, outputs)


def ingest_rat_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived input folders, and load their dBASE files into one typed table."""
    outputs = Outputs(spark, out_dir)
    load_archive(Inputs(spark, data_dir)["rat_files"], outputs)
    return outputs["rat_records"].read()


def inventory_input_folders(
    spark: SparkSession, data_dir: str, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """Count the files, attribute tables, empty tables and bytes in each county's folder.

    The files are listed but not opened, so this is a cheap preview of an ingest. ``folders`` maps
    each edition to an input folder to use instead of the archive.
    """
    if folders is not None:
        return counties.folder_inventory(InputFolders(spark, folders).listing())
    archive = ArchivedFiles(Inputs(spark, data_dir)["rat_files"])
    with archive.unpacked() as extracted:
        unsafe_files = archive.unsafe().select("file_path", F.length("content"))
        return counties.folder_inventory(extracted.listing().union(unsafe_files))


def rat_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the manifest of files required for a full run, and record the missing or empty ones."""
    inputs = Inputs(spark, data_dir)
    years = inputs["mapped_years"]
    manifest = counties.rat_manifest(years)
    checked = materialize(counties.check_manifest(manifest, inputs["rat_files"]))
    missing_table = Outputs(spark, out_dir)["missing_inputs"]
    missing_table.replace(counties.missing_inputs(checked), covering=years)
    log.info("Missing and empty files are listed in %s", missing_table.path)
    return checked


def resolve_requested_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each review request to its counties and mapped years, with a validation status."""
    inputs = Inputs(spark, data_dir)
    requested = spreadsheets.read_units(inputs["qa_requests"], inputs["csv_files"])
    return counties.resolve_units(requested, inputs["mapped_years"])


def load_lookup_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load submitted code lookups into a typed table with split labels, and list rejected files."""
    files = Inputs(spark, data_dir).csv_files(LOOKUP_FOLDER)
    outputs = Outputs(spark, out_dir)
    rejected = spreadsheets.find_files_missing_columns(
        files, spreadsheets.LOOKUP_COLUMNS
    )
    outputs["rejected_lookups"].replace(rejected, covering=files)
    lookups = split_labels(spreadsheets.read_lookup(files)).select(
        "file_path", "line_no", "code", "early_class", "late_class", "status"
    )
    return outputs["lookups"].replace(lookups, covering=files).read()


def merge_mapped_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the mapped-years sheets into the stored table and quarantine invalid records.

    The table is initialized from the approved years. Only counties that change are written.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    files = inputs.csv_files(YEARS_FOLDER)
    records = spreadsheets.read_unit_years(files)
    rejected = spreadsheets.find_files_missing_columns(files, spreadsheets.YEAR_COLUMNS)
    quarantine = (
        records.where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "unit_id", "as_sent", "reason")
        .unionByName(rejected.withColumn("reason", F.lit("missing_column")), True)
    )
    outputs["years_quarantine"].replace(quarantine, covering=files)
    target = outputs["mapped_years"]
    if not target.exists():
        target.overwrite(inputs["mapped_years"])
    merged = materialize(counties.upsert_years(target.read(), records))
    target.replace(
        merged.where(F.col("action") != "unchanged").select(
            "unit_id", *counties.YEAR_COLUMNS
        )
    )
    return merged


def validate_rat_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the tile rows into clean and quarantine tables, and return a summary of all rows."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    rows = inputs.checked("rat_rows")
    years = inputs["mapped_years"]
    tiles = inputs["map_tiles"]
    clean = outputs["clean_rows"]
    quarantine = outputs["quarantined_rows"]
    is_ok = F.col("status") == "ok"
    with cached(
        accounting.validate_rows(rows, years, tiles, inputs.legend)
    ) as validated:
        rejected = validated.where(~is_ok).select(*rows.columns, "status", "copies")
        quarantine.overwrite(accounting.explode_copies(rejected))
        clean.overwrite(validated.where(is_ok).select(*rows.columns))
    accepted = clean.read().withColumn("status", F.lit("ok"))
    return accounting.validation_summary(quarantine.read().unionByName(accepted))
