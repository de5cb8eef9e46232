"""Wide-format, human-readable sheets of change matrices and class totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covershift.functions.area import (
    acres_to_e4,
    e4_to_acres,
    coalesce_zero,
    pixels_to_acres,
)
from covershift.functions.labels import (
    DECREASE,
    INCREASE,
    parse_report_label,
    report_label,
    totals_label,
)
from covershift.functions.text import quoted_name
from covershift.functions.years import matches_period, years_in_order
from covershift.operators.counties import YEAR_COLUMNS
from covershift.operators.legend import ClassAxis
from covershift.operators.matrix import grid_rows
from covershift.operators.totals import order_totals
from covershift.schemas import NEW_EDITION, OLD_EDITION

SHEET_ROW_COLUMNS = ["unit_id", "sheet", "row_label", "row_ord"]

_PERIODS = {"p1": ("t1", "t2"), "p2": ("t2", "t3")}
_TOTALS_COLUMNS = (
    ("t1", "p1", OLD_EDITION),
    ("t1", "p1", NEW_EDITION),
    ("t2", "p1", OLD_EDITION),
    ("t2", "p1", NEW_EDITION),
    ("t2", "p2", NEW_EDITION),
    ("t3", "p2", NEW_EDITION),
)


def value_columns(axis: ClassAxis) -> list[str]:
    """Return a wide matrix's value column names: class abbreviations and ``Decrease``, lowercased."""
    names = [label.lower() for label in (*axis.labels, DECREASE)]
    all_names = [*SHEET_ROW_COLUMNS, *names]
    duplicates = sorted({name for name in names if all_names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"These classes cannot be sheet columns: {', '.join(duplicates)}"
        )
    return names


def sheet_schema(axis: ClassAxis) -> StructType:
    """Return the schema of a wide matrix."""
    schema = StructType.fromDDL(
        "unit_id string, sheet string, row_label string, row_ord int"
    )
    for name in value_columns(axis):
        schema.add(name, "double")
    return schema


def conform_sheets(sheets: DataFrame, axis: ClassAxis) -> DataFrame:
    """Select and cast wide matrix columns by name, raising if a value column is missing."""
    missing = [name for name in value_columns(axis) if name not in sheets.columns]
    if missing:
        raise ValueError(f"The sheets have no column for {', '.join(missing)}")
    amounts = [
        F.col(quoted_name(c)).cast("double").alias(c) for c in value_columns(axis)
    ]
    return sheets.withColumn("row_ord", F.col("row_ord").cast("int")).select(
        *SHEET_ROW_COLUMNS, *amounts
    )


def pivot_matrix(grids: DataFrame, axis: ClassAxis) -> DataFrame:
    """Pivot ``matrix_grids`` into named sheets, with one column per late class and the totals last."""
    amounts = [
        e4_to_acres(F.get("amounts", index)).alias(name)
        for index, name in enumerate(value_columns(axis))
    ]
    sheet_rows = grid_rows(grids, axis).withColumn(
        "sheet", report_label(F.col("edition"))
    )
    return sheet_rows.select(*SHEET_ROW_COLUMNS, *amounts)


def unpivot_matrix(sheets: DataFrame, axis: ClassAxis) -> DataFrame:
    """Unpivot ``pivot_matrix`` output to one row per raster and cell, dropping the two null corners."""
    amounts = F.array(*map(quoted_name, value_columns(axis)))
    parsed_sheets = conform_sheets(sheets, axis).select(
        "*", *parse_report_label(F.col("sheet"))
    )
    return (
        parsed_sheets.select(
            "unit_id",
            "edition",
            "early_year",
            "late_year",
            "row_label",
            F.posexplode(amounts).alias("col_label", "acres"),
        )
        .where(F.col("acres").isNotNull())
        .withColumn("col_label", F.col("col_label") + 1)
        .withColumn("col_label", axis.label("col_label", [DECREASE]))
    )


def compare_sheets(old: DataFrame, new: DataFrame, axis: ClassAxis) -> DataFrame:
    """Return the cells that were added, removed or changed between two sets of wide matrices.

    ``diff_ratio`` is a fraction of the new sheet's total change. Sheets are matched row by row, and
    only rows that differ are unpivoted. A duplicate row key on either side raises an error.
    """
    row_keys = ["unit_id", "sheet", "row_label"]
    values = F.array(*map(quoted_name, value_columns(axis)))
    error_message = F.concat_ws(" ", F.lit("A run has this row twice:"), *row_keys)

    def require_unique(side: str) -> Column:
        value = F.when(F.count(side) > 1, F.raise_error(error_message)).otherwise(
            F.max(side)
        )
        return value.alias(side)

    total = F.max(F.when(F.col("row_label") == INCREASE, F.element_at("new", -1)))
    difference = acres_to_e4(F.col("new")) - acres_to_e4(F.col("old"))
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_arrays = [F.coalesce(side, F.array()).alias(side) for side in ("old", "new")]
    cells = F.arrays_zip(
        F.lit([*axis.labels, DECREASE]).alias("col_label"), *value_arrays
    )
    return (
        old.select(*row_keys, values.alias("old"))
        .unionByName(
            new.select(*row_keys, values.alias("new")), allowMissingColumns=True
        )
        .repartition("unit_id", "sheet")
        .groupBy(*row_keys)
        .agg(require_unique("old"), require_unique("new"))
        .withColumn("total", total.over(Window.partitionBy("unit_id", "sheet")))
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*row_keys, "total", F.inline(cells))
        .where((F.isnull("old") != F.isnull("new")) | (difference != 0))
        .select(
            *row_keys,
            "col_label",
            status.alias("status"),
            *[F.col(side).alias(f"{side}_acres") for side in ("old", "new")],
            e4_to_acres(difference).alias("diff_acres"),
            F.try_divide(difference, acres_to_e4(F.col("total"))).alias("diff_ratio"),
        )
    )


def pivot_totals(
    totals: DataFrame, years: DataFrame, pixel_area_m2: float = 1.0
) -> DataFrame:
    """Pivot class totals into six acreage columns, one per date of a county's three rasters.

    Counties are mapped in different years, so the columns are named by role, such as
    ``t2_p1_2024ed``, and ``header`` holds the county-specific labels. A value is null if the
    county lacks the raster, and 0 if the raster lacks the class.
    """
    county_window = Window.partitionBy("unit_id")
    labels, pixel_sums, acre_cols = [], [], []
    for year, period, edition in _TOTALS_COLUMNS:
        early, late = _PERIODS[period]
        col_name = f"{year}_{period}_{edition}"
        pixels = F.col("early_pixels" if year == early else "late_pixels")
        in_raster = (F.col("edition") == edition) & matches_period(early, late)
        has_raster = F.count(col_name).over(county_window) > 0
        labels.append(
            totals_label(F.col(year), F.col(early), F.col(late), F.lit(edition))
        )
        pixel_sums.append(F.sum(F.when(in_raster, pixels)).alias(col_name))
        area = pixels_to_acres(coalesce_zero(col_name), pixel_area_m2)
        acre_cols.append(F.when(has_raster, area).alias(col_name))
    header = F.array_join(F.sort_array(F.array(*labels)), ",").alias("header")
    pivoted = (
        totals.join(years.where(years_in_order()), "unit_id")
        .groupBy("unit_id", *YEAR_COLUMNS, "land_cover")
        .agg(*pixel_sums)
    )
    return order_totals(pivoted).select(
        "unit_id", "land_cover", "row_ord", header, *acre_cols
    )
