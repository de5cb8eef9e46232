"""Jobs that compute change matrices, edition differences and class totals from the tile rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.labels import MARGINS, TOTALS_SHEET
from covershift.functions.text import quoted_name
from covershift.operators import editions as edition_ops
from covershift.operators import matrix, sheets, totals, transitions
from covershift.operators.legend import Legend
from covershift.operators.skew import hint_hash_join, task_count
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.schemas import EDITIONS, PERIOD_KEYS, RASTER_KEYS
from covershift.session import materialize, resolve_output_folder
from covershift.settings import SHARED_CODE_MODES, Measures
from covershift.sources.sheets import read_sheets, build_sheet_files
from covershift.sources.store import StoredTable


def decode_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Aggregate tiles into each raster's attribute table, and store it with class names and acres."""
    inputs = Inputs(spark, data_dir)
    decoded = transitions.decode_transitions(
        inputs["rat_rows"], inputs.legend, measures.pixel_area_m2
    )
    return Outputs(spark, out_dir, measures)["transitions"].replace(decoded).read()


def _store_matrices(
    tables: DataFrame, n_rows: int, legend: Legend, outputs: Outputs
) -> StoredTable:
    """Expand ``county_tables`` into ``n_rows`` matrix positions, written by the same tasks."""
    target = outputs["matrices"]
    matrices = matrix.change_matrices(
        target.dealt(tables, n_rows), legend, outputs.measures
    )
    return target.replace(matrices, n_rows=n_rows)


def change_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Store each raster's from/to matrix in acres, with margins and flags."""
    inputs = Inputs(spark, data_dir)
    n_rows = matrix.count_positions(inputs["rat_rows"], inputs.legend.axis)
    outputs = Outputs(spark, out_dir, measures)
    return _store_matrices(
        inputs.county_tables(), n_rows, inputs.legend, outputs
    ).read()


def full_name_matrices(
    spark: SparkSession, data_dir: str, measures: Measures = Measures()
) -> DataFrame:
    """Build change matrices without a class list, taking classes and their order from the lookup."""
    inputs = Inputs(spark, data_dir)
    legend = Legend(inputs["change_lookup"])
    tables = transitions.county_tables(inputs["rat_rows"], legend)
    return matrix.plain_matrices(tables, legend, measures)


def edition_difference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    editions: Sequence[str] = EDITIONS,
    measures: Measures = Measures(),
) -> DataFrame:
    """Subtract the old edition's stored matrices from the new one's, and store the differences.

    Matrices that do not exist yet, or were computed with different ``measures``, are first built
    from the tile rows. Raises ``ValueError`` if an outdated county has no tile rows.
    """
    edition_pair = edition_ops.validate_edition_pair(editions)
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    matrix_table = outputs["matrices"]
    if not matrix_table.exists():
        change_matrices(spark, data_dir, outputs.folder, measures)
    elif not (
        outdated := outputs.outdated_counties(inputs["rat_rows"], "matrices")
    ).isEmpty():
        # Aggregate before joining to avoid shuffling tile rows, however many counties are outdated.
        outdated_ids = hint_hash_join(outdated)
        code_totals = transitions.code_totals(inputs["rat_rows"]).join(
            outdated_ids, "unit_id", "left_semi"
        )
        rasters = (
            inputs["rat_rows"]
            .select(*RASTER_KEYS)
            .distinct()
            .join(outdated_ids, "unit_id", "left_semi")
        )
        n_outdated_rows = matrix.count_positions(rasters, inputs.legend.axis)
        tables = transitions.county_tables(code_totals, inputs.legend)
        _store_matrices(tables, n_outdated_rows, inputs.legend, outputs)
    matrices = matrix_table.read()
    diff_table = outputs["differences"]
    n_rows = matrices.count()
    partitioned = diff_table.dealt(matrices, n_rows)
    differences = edition_ops.compare_editions(
        partitioned, edition_pair, by_county=True
    )
    return diff_table.overwrite(differences, n_rows).read()


def difference_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    editions: Sequence[str] = EDITIONS,
    measures: Measures = Measures(),
) -> DataFrame:
    """Compare significant edition differences when codes sharing a class pair are averaged or summed.

    The differences are written once per mode, with the mode in ``measures`` last. ``significant_by``
    is ``mean`` or ``sum`` if a transition reaches ``min_ratio`` only in that mode, else ``both``.
    """
    folder = resolve_output_folder(spark, out_dir)
    ratios_by_mode = []
    is_cell = ~F.col("row_label").isin(*MARGINS) & ~F.col("col_label").isin(*MARGINS)
    join_keys = [*PERIOD_KEYS, "from_class", "to_class"]
    for mode in sorted(SHARED_CODE_MODES, key=measures.shared_codes.__eq__):
        mode_measures = replace(measures, shared_codes=mode)
        cells = edition_difference(
            spark, data_dir, folder, editions, mode_measures
        ).where(is_cell)
        ratios = cells.select(*PERIOD_KEYS, "row_label", "col_label", "diff_ratio")
        ratios_by_mode.append(ratios.toDF(*join_keys, f"{mode}_ratio"))
    by_mean, by_sum = (
        F.abs(f"{mode}_ratio") >= measures.min_ratio for mode in ("mean", "sum")
    )
    significant_by = (
        F.when(by_mean & by_sum, "both").when(by_mean, "mean").otherwise("sum")
    )
    n_partitions = task_count(spark, len(ratios_by_mode) * ratios_by_mode[0].count())
    left, right = (
        ratios.repartition(n_partitions, *join_keys) for ratios in ratios_by_mode
    )
    return (
        left.join(right, join_keys)
        .where(by_mean | by_sum)
        .select(
            *join_keys,
            "mean_ratio",
            "sum_ratio",
            significant_by.alias("significant_by"),
        )
    )


def class_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Store each county's acres per class at the early and late dates of each raster."""
    inputs = Inputs(spark, data_dir)
    result = totals.class_totals(
        inputs.county_tables(), inputs.legend, measures.pixel_area_m2
    )
    return Outputs(spark, out_dir, measures)["totals"].replace(result).read()


def export_matrix_sheets(
    rows: DataFrame, legend: Legend, outputs: Outputs
) -> DataFrame:
    """Export the change matrices of tile ``rows`` as wide CSV sheets, and return the sheet rows."""
    tables = transitions.county_tables(rows, legend)
    grids = materialize(matrix.matrix_grids(tables, legend, outputs.measures))
    wide = sheets.pivot_matrix(grids, legend.axis)
    # Cast to decimal: as a double, one pixel's area would be written as 2.0E-4 instead of 0.0002.
    decimal_columns = {
        name: F.col(quoted_name(name)).cast("decimal(24, 4)")
        for name in sheets.value_columns(legend.axis)
    }
    # Shuffling a grid is much cheaper than writing it, so repartition by county to use every core.
    by_county = grids.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "unit_id"
    )
    sheet_rows = sheets.pivot_matrix(by_county, legend.axis).withColumns(
        decimal_columns
    )
    outputs.export("matrix_sheets").replace(
        build_sheet_files(sheet_rows, F.col("sheet"))
    )
    return wide


def matrix_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Export every change matrix as a wide CSV sheet, and return the sheet rows.

    Each sheet is written to ``<out_dir>/counties/<county>/<sheet>.csv``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    return export_matrix_sheets(inputs["rat_rows"], inputs.legend, outputs)


def read_matrix_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Export the wide sheets, then read them back and unpivot to one row per matrix position."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    wide = export_matrix_sheets(inputs["rat_rows"], inputs.legend, outputs)
    reloaded = read_sheets(outputs.export("matrix_sheets").read(), wide.schema)
    return sheets.unpivot_matrix(reloaded, inputs.legend.axis)


def totals_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Export each county's class totals as a CSV sheet, with its six dates pivoted to columns.

    Each sheet is written to ``<out_dir>/counties/<county>/LC_Totals.csv``.
    """
    inputs = Inputs(spark, data_dir)
    per_raster = totals.total_acres(inputs.period_totals())
    wide = sheets.pivot_totals(
        per_raster, inputs["mapped_years"], measures.pixel_area_m2
    )
    export = Outputs(spark, out_dir, measures).export("totals_sheets")
    export.replace(
        build_sheet_files(wide, F.lit(TOTALS_SHEET)), covering=inputs["rat_rows"]
    )
    return read_sheets(export.read(), wide.schema)
