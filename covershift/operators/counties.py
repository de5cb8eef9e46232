"""Resolution of a run's counties, their mapped years and their required input files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.functions.paths import RAT_SUFFIX, extract_input_folder, rat_path
from covershift.functions.years import EDITION_YEARS, expected_rasters
from covershift.operators.skew import balanced_join
from covershift.schemas import RASTER_KEYS

YEAR_COLUMNS = ["t1", "t2", "t3"]


def resolve_units(requested_units: DataFrame, years: DataFrame) -> DataFrame:
    """Add mapped years and a ``status`` to the unit IDs from ``read_units``.

    The status is the request's ``failure`` if set, otherwise ``ok`` or ``unknown_unit``.
    """
    known_units = years.withColumn("known", F.lit("ok"))
    status = F.coalesce("failure", "known", F.lit("unknown_unit"))
    year_cols = [
        F.when(status == "ok", F.col(c)).alias(c) for c in years.drop("unit_id").columns
    ]
    joined = balanced_join(
        requested_units, known_units, ["unit_id"], ["request_id"], "left"
    )
    return joined.select("request_id", "unit_id", status.alias("status"), *year_cols)


def period_pairs(
    years: DataFrame, edition_years: Mapping[str, Sequence[str]] = EDITION_YEARS
) -> DataFrame:
    """List each county's expected rasters, one per edition and pair of consecutive mapped years."""
    return years.select("unit_id", F.inline(expected_rasters(edition_years)))


def rat_manifest(
    years: DataFrame, edition_years: Mapping[str, Sequence[str]] = EDITION_YEARS
) -> DataFrame:
    """Return ``period_pairs`` with the ``file_path`` of each raster's attribute table."""
    return period_pairs(years, edition_years).withColumn("file_path", rat_path())


def check_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Mark each file in the manifest as ``present``, ``empty`` or ``missing``.

    A missing file gets a ``stray_path`` if its folder contains an attribute table that is not in
    the manifest, which is usually the expected file under the wrong name.
    """
    path = F.col("file_path")
    rat_files = files.where(path.endswith(RAT_SUFFIX))
    file_statuses = rat_files.select(
        "file_path",
        F.when(F.length("content") > 0, "present").otherwise("empty").alias("status"),
    )
    unmatched_files = (
        rat_files.join(manifest, "file_path", "left_anti")
        .groupBy(extract_input_folder(path).alias("folder"))
        .agg(F.min(path).alias("stray_path"))
    )
    is_same_folder = F.col("folder") == F.format_string(
        "%s/%s/input/", "edition", "unit_id"
    )
    return (
        manifest.join(file_statuses, "file_path", "left")
        .join(unmatched_files, is_same_folder & F.col("status").isNull(), "left")
        .fillna({"status": "missing"})
        .select(*RASTER_KEYS, "file_path", "status", "stray_path")
    )


def missing_inputs(checked_manifest: DataFrame) -> DataFrame:
    """Return the missing or empty files from ``check_manifest``, which would block a run."""
    return checked_manifest.where(F.col("status") != "present")


def upsert_years(years: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert valid sheet records into ``years``, reporting each county's ``action`` and source.

    Uses the latest record per county, ordered by file modification time, path and line number.
    """
    update = F.struct(
        "modified_at", "file_path", "line_no", F.struct(*YEAR_COLUMNS).alias("years")
    )
    latest_updates = (
        records.where(F.col("reason").isNull())
        .groupBy("unit_id")
        .agg(F.max(update).alias("sent"))
    )
    existing = F.col("held")
    merged = F.coalesce("sent.years", "held")
    action = (
        F.when(existing.isNull(), "inserted")
        .when(merged == existing, "unchanged")
        .otherwise("updated")
    )
    return (
        years.select("unit_id", F.struct(*YEAR_COLUMNS).alias("held"))
        .join(latest_updates, "unit_id", "full")
        .select(
            "unit_id",
            *[merged[year].alias(year) for year in YEAR_COLUMNS],
            action.alias("action"),
            F.col("sent.file_path").alias("source_path"),
        )
    )


def folder_inventory(listing: DataFrame) -> DataFrame:
    """Aggregate a listing of ``file_path`` and ``size`` by edition and county folder.

    A grouping key is null for files above that folder level. ``is_complete`` is false if part of
    the folder could not be listed, as indicated by a null size.
    """
    path_parts = F.split("file_path", "/")
    size = F.col("size")
    folder_depth = F.size(path_parts) - size.isNotNull().cast("int")
    folders = [
        F.when(folder_depth > level, F.get(path_parts, level)) for level in range(2)
    ]
    is_rat_file = F.col("file_path").endswith(RAT_SUFFIX)
    return listing.groupBy(
        folders[0].alias("edition"), folders[1].alias("unit_id")
    ).agg(
        F.count(size).alias("n_files"),
        F.count_if(is_rat_file).alias("n_tables"),
        F.count_if(is_rat_file & (size == 0)).alias("n_empty_tables"),
        sum_or_zero(size).alias("n_bytes"),
        F.bool_and(size.isNotNull()).alias("is_complete"),
    )
