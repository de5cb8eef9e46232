"""Batch jobs that process corrected tiles from the map producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.labels import TOTAL_ACRES, is_total_change, totals_label
from covershift.operators import fixes, release
from covershift.operators.accounting import tile_coverage
from covershift.operators.editions import compare_editions
from covershift.operators.legend import Legend
from covershift.operators.matrix import (
    change_cells,
    change_matrices,
    count_positions,
    flag_counts,
    summed_total_change,
)
from covershift.operators.skew import balanced_join
from covershift.operators.totals import class_totals
from covershift.operators.transitions import county_tables
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.schemas import NEW_EDITION, PERIOD_KEYS, RASTER_KEYS
from covershift.session import cached, materialize
from covershift.settings import Measures


def apply_rat_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the fixes into the stored tile rows and summarise each stored delivery.

    The merge writes only the corrected deliveries, in a single run. Fixes that are already
    applied, or are older than an applied fix, are skipped.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir)["attribute_rows"]
    pending = fixes.get_latest_fixes(inputs["rat_fixes"])
    if table.exists():
        pending = fixes.unapplied_fixes(
            pending, table.read_buckets_of(inputs["rat_fixes"])
        )
    else:
        rows = inputs["rat_rows"]
        table.overwrite(fixes.with_default_fix_columns(rows), rows.count())
    return fixes.delivery_summary(table.replace(fixes.fixes_to_rows(pending)).read())


def fix_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tile corrections resolved flagged transitions or introduced new ones."""
    inputs = Inputs(spark, data_dir)
    return fixes.fix_outcomes(inputs["rat_rows"], inputs["rat_fixes"], inputs.legend)


def fix_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the audit trail: every version of each corrected delivery and its validity period."""
    inputs = Inputs(spark, data_dir)
    history = fixes.fix_history(inputs["rat_rows"], inputs["rat_fixes"])
    return Outputs(spark, out_dir)["fix_history"].overwrite(history).read()


def store_results(
    rows: DataFrame, legend: Legend, outputs: Outputs, counties: DataFrame | None = None
) -> None:
    """Replace the stored matrices, differences and totals of the counties in ``rows``.

    Pass ``counties`` explicitly if some may have no rows left, so their stale results are deleted.
    """
    measures = outputs.measures
    with cached(county_tables(rows, legend)) as tables:
        scope = tables if counties is None else counties
        n_rows = count_positions(tables, legend.axis)
        matrices = change_matrices(
            outputs["matrices"].dealt(tables, n_rows), legend, measures
        )
        outputs["matrices"].replace(matrices, scope, n_rows=n_rows)
        differences = compare_editions(matrices, by_county=True)
        outputs["differences"].replace(differences, scope, n_rows=n_rows)
        outputs["totals"].replace(
            class_totals(tables, legend, measures.pixel_area_m2), scope
        )


def results_summary(outputs: Outputs) -> DataFrame:
    """Return per-raster summary metrics from the stored matrices, totals and differences."""
    early = F.col("early_year")
    late = F.col("late_year")
    areas = outputs["totals"].read().where(F.col("land_cover") == TOTAL_ACRES)
    differences = outputs["differences"].read().where(is_total_change())
    return (
        outputs["matrices"]
        .read()
        .where(is_total_change() | F.col("severity").isNotNull())
        .groupBy(*RASTER_KEYS)
        .agg(summed_total_change(F.col("acres")), *flag_counts())
        .withColumn("label", totals_label(early, early, late, F.col("edition")))
        .join(
            areas.select("unit_id", "label", F.col("acres").alias("total_acres")),
            ["unit_id", "label"],
            "left",
        )
        .join(differences.select(*PERIOD_KEYS, "diff_acres"), PERIOD_KEYS, "left")
    )


def refresh_fixed_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Incrementally refresh the results of counties with fixes, and summarise all results.

    If the output directory has no results, they are first computed from the uncorrected rows.
    Counties whose results were computed with different ``measures`` are also refreshed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    rows = inputs["rat_rows"]
    corrections = inputs["rat_fixes"]
    stale = fixed = corrections.select("unit_id").distinct()
    tables = "matrices", "differences", "totals"
    if all(outputs[table].exists() for table in tables):
        stale = fixed.union(
            outputs.outdated_counties(rows.select("unit_id").union(stale), *tables)
        )
    else:
        store_results(rows, inputs.legend, outputs)
    affected = balanced_join(
        rows, stale.distinct(), ["unit_id"], spread_by=["tile_id", "code"]
    )
    store_results(
        fixes.merge_fixes(affected, corrections), inputs.legend, outputs, stale
    )
    metric_cols = [
        "change_acres",
        "n_invalid",
        "n_unlikely",
        "total_acres",
        "diff_acres",
    ]
    return (
        results_summary(outputs)
        .join(fixed.withColumn("refreshed", F.lit(True)), "unit_id", "left")
        .fillna({"refreshed": False})
        .select(*RASTER_KEYS, "refreshed", *metric_cols)
    )


def release_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
    edition: str = NEW_EDITION,
) -> DataFrame:
    """Publish the corrected rows of the counties that pass review, and hold back the rest.

    A county is ``incomplete`` if its tile coverage has gaps, needs a ``fix`` for an invalid
    transition or a confirmed error, and awaits inspection if a large unlikely transition has no
    verdict. All of these are listed in ``release_holds``. ``published_rows`` is overwritten
    atomically, so no county is ever partially published, and one that no longer passes is removed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    legend = inputs.legend
    tiles = inputs["map_tiles"]
    years = inputs["mapped_years"]
    in_edition = F.col("edition") == edition
    delivered, corrections, reviews = (
        inputs[table].where(in_edition)
        for table in ("rat_rows", "rat_fixes", "flag_reviews")
    )
    rows = fixes.merge_fixes(delivered, corrections)
    cells = materialize(change_cells(county_tables(rows, legend), legend, measures))
    gaps = tile_coverage(
        rows, tiles, years, pixel_area_m2=measures.pixel_area_m2
    ).where(in_edition)
    verdicts = release.flag_verdicts(reviews, corrections, legend)
    findings = materialize(
        release.release_findings(gaps, cells, verdicts, legend, measures)
    )
    counties = cells.select("unit_id", F.lit(True).alias("has_rows"))
    counties = counties.unionByName(years.select("unit_id"), allowMissingColumns=True)
    status = materialize(release.release_status(counties, findings))

    outputs["release_holds"].overwrite(findings.where(F.col("finding") != release.REAL))
    released = status.where(F.col("status") == release.RELEASED).select("unit_id")
    released_rows = balanced_join(
        rows, released, ["unit_id"], ["tile_id", "code"], "left_semi"
    )
    published = (
        outputs["published_rows"]
        .overwrite(released_rows.select(*delivered.columns))
        .read()
    )
    counts = published.groupBy("unit_id").agg(F.count("*").alias("n_published"))
    return status.join(counts, "unit_id", "left").fillna({"n_published": 0})
