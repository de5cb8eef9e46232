"""Build county report sheets as a single long-format table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import (
    E4_PER_ACRE,
    e4_to_acres,
    coalesce_zero,
    pixels_to_acres,
)
from covershift.functions.arrays import make_struct
from covershift.functions.labels import (
    INVALID,
    TOTALS_SHEET,
    UNLIKELY,
    is_matrix_sheet,
    report_label,
)
from covershift.operators.legend import Legend
from covershift.operators.matrix import (
    change_cells,
    flag_counts,
    matrix_grids,
    summed_total_change,
    explode_grids,
    with_severity,
)
from covershift.operators.totals import class_totals
from covershift.operators.transitions import code_totals
from covershift.schemas import CLASS_PAIR_KEYS, PERIOD_KEYS, RASTER_KEYS
from covershift.settings import Measures


def _sheet_grids(grids: DataFrame, n_classes: int) -> DataFrame:
    """Build a matrix sheet per ``matrix_grids`` row, plus a diff against the previous edition, if any.

    Divide a ``grid`` value by the sheet's ``divisor`` to get the reported amount.
    """
    by_edition = Window.partitionBy(*PERIOD_KEYS).orderBy("edition")
    grid = F.col("grid")
    edition = F.col("edition")
    previous = F.col("older")
    diff_grid = F.zip_with(
        grid, previous.grid, lambda new, old: F.zip_with(new, old, lambda a, b: a - b)
    )
    matrix_sheet = make_struct(
        sheet=report_label(edition), grid=grid, divisor=E4_PER_ACRE, is_matrix=True
    )
    diff_sheet = make_struct(
        sheet=report_label(edition, previous.edition),
        grid=diff_grid,
        divisor=grid[n_classes][n_classes],
        is_matrix=False,
    )
    return (
        grids.withColumn("older", F.lag(F.struct(edition, grid)).over(by_edition))
        .select("unit_id", "pixels", F.inline_outer(F.array(matrix_sheet, diff_sheet)))
        .where(grid.isNotNull())
    )


def _classify_finding(n_classes: int, measures: Measures) -> Column:
    amount = F.col("amount")
    severity = F.col("severity")
    share = F.try_divide(
        amount, pixels_to_acres(F.col("pixels"), measures.pixel_area_m2)
    )
    is_diff_cell = ~F.col("is_matrix") & (F.greatest("row_ord", "col_ord") <= n_classes)
    return (
        F.when(severity == INVALID, "fix")
        .when((severity == UNLIKELY) & (share >= measures.min_share), "inspect")
        .when(is_diff_cell & (F.abs(amount) >= measures.min_ratio), "differs")
    )


def report_rows(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Build the flagged matrices, edition differences and totals from ``county_tables``.

    Each row is one cell of a ``sheet``. Within a period, each edition is compared with the previous
    one in name order. ``amount`` is in acres, except on difference sheets, where it is a fraction
    of the newer edition's total change. ``finding`` is ``fix`` for an invalid cell, ``inspect`` for
    a significant unlikely cell, and ``differs`` for a significant difference.
    """
    n_classes = len(legend.axis)
    grids = _sheet_grids(matrix_grids(tables, legend, measures), n_classes)
    is_flaggable = F.col("is_matrix") & (F.col("acres_e4") > 0)
    totals = class_totals(tables, legend, measures.pixel_area_m2).withColumnsRenamed(
        {"land_cover": "row_label", "label": "col_label", "acres": "amount"}
    )
    return (
        with_severity(explode_grids(grids, legend.axis), legend, is_flaggable)
        .withColumn("amount", F.try_divide("acres_e4", "divisor"))
        .withColumn("finding", _classify_finding(n_classes, measures))
        .unionByName(
            totals.withColumn("sheet", F.lit(TOTALS_SHEET)), allowMissingColumns=True
        )
        .select(
            "unit_id",
            "sheet",
            "row_label",
            "col_label",
            "amount",
            "severity",
            "finding",
        )
    )


def report_summary(report: DataFrame) -> DataFrame:
    """Summarize each county's row count, flag counts by severity and total change across matrices."""
    total_change = summed_total_change(F.when(is_matrix_sheet(), F.col("amount")))
    return report.groupBy("unit_id").agg(
        F.count("*").alias("n_rows"), *flag_counts(), total_change
    )


def file_checks(
    readable_files: DataFrame,
    records: DataFrame,
    legend: Legend,
    measures: Measures = Measures(),
) -> DataFrame:
    """Return each readable file's record count, with the total change and flag counts of its matrix."""
    raster_metrics = (
        change_cells(code_totals(records.repartition(*RASTER_KEYS)), legend, measures)
        .where(F.col("acres_e4") > 0)
        .join(legend.rules, CLASS_PAIR_KEYS, "left")
        .groupBy(*RASTER_KEYS)
        .agg(e4_to_acres(F.sum("acres_e4")).alias("change_acres"), *flag_counts())
    )
    metric_cols = [
        coalesce_zero(name).alias(name)
        for name in ("change_acres", "n_invalid", "n_unlikely")
    ]
    return (
        readable_files.select(
            "file_path", "raster.*", F.col("n_live").alias("n_records")
        )
        .join(raster_metrics, RASTER_KEYS, "left")
        .select("file_path", *RASTER_KEYS, "n_records", *metric_cols)
    )
