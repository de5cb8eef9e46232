"""Build the from/to change matrix of each raster.

A matrix has three representations. *Cells* are sparse rows, one per observed class pair. A
*grid* is one row per raster that holds the dense matrix as nested arrays, which is where zeros
and margins are filled in. The long-format *matrix* has one labelled row per position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import (
    acres_to_e4,
    e4_to_acres,
    coalesce_zero,
    round_acres,
    sum_or_zero,
)
from covershift.functions.arrays import array_sum, bind
from covershift.functions.labels import (
    DECREASE,
    INVALID,
    MARGINS,
    UNLIKELY,
    is_total_change,
)
from covershift.operators.legend import ClassAxis, Legend, is_change
from covershift.schemas import CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.settings import Measures

POSITION_COLUMNS = ["row_label", "col_label", "row_ord", "col_ord"]


def transition_cells(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Cross-tabulate ``county_tables`` into ``n_codes``, ``pixels`` and ``acres_e4`` per pair.

    Codes not on the axis are grouped under a null pair, so that a raster with only such codes
    still gets a matrix, and a raster's ``pixels`` sum to its total labelled area.
    """
    coded_pixels = F.when(F.col("code").isNotNull(), F.col("pixel_count"))
    divisor = F.col("n_codes") if measures.shared_codes == "mean" else F.lit(1)
    return (
        tables.join(legend.codes, "code", "left")
        .groupBy(*RASTER_KEYS, *CLASS_PAIR_KEYS)
        .agg(
            F.count(coded_pixels).alias("n_codes"),
            sum_or_zero(coded_pixels).alias("pixels"),
        )
        .withColumn(
            "acres_e4", round_acres(F.col("pixels"), divisor, measures.pixel_area_m2)
        )
    )


def zero_diagonal(cells: DataFrame) -> DataFrame:
    """Set ``acres_e4`` to 0 for diagonal (no-change) cells and cells with a null class pair."""
    return cells.withColumn(
        "acres_e4", F.when(is_change(), F.col("acres_e4")).otherwise(0)
    )


def change_cells(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Compute the sparse change matrix cells from ``county_tables``."""
    return zero_diagonal(transition_cells(tables, legend, measures))


def densify_cells(
    cells: DataFrame,
    axis: ClassAxis,
    value_col: str = "acres_e4",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Build a zero-filled ``grid`` of ``value_col`` per raster, with one array per early class.

    The columns named in ``totals`` are summed over the raster.
    """

    def build_grid(sparse_cells: Column) -> Column:
        def build_row(from_ord: Column) -> Column:
            row_map = F.map_from_entries(
                F.filter(sparse_cells, lambda cell: cell.from_ord == from_ord).entry
            )
            return bind(
                row_map,
                lambda values: F.transform(
                    positions, lambda to_ord: coalesce_zero(values[to_ord])
                ),
            )

        return F.transform(positions, build_row)

    positions = axis.positions()
    cell = F.struct("from_ord", F.struct("to_ord", value_col).alias("entry"))
    nonzero_cells = F.collect_list(
        F.when(axis.slot().isNotNull() & (F.col(value_col) != 0), cell)
    )
    sums = [F.sum(name).alias(name) for name in totals]
    return cells.groupBy(*RASTER_KEYS).agg(
        bind(nonzero_cells, build_grid).alias("grid"), *sums
    )


def class_decrease(grid: Column) -> Column:
    """Return the loss per class: the row sums of a grid."""
    return F.transform(grid, lambda row: array_sum(row))


def class_increase(grid: Column) -> Column:
    """Return the gain per class: the column sums of a grid."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.size(grid))
    return F.aggregate(
        grid, zeros, lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b)
    )


def net_change(increase: Column, decrease: Column) -> Column:
    """Return gain minus loss for each class."""
    return F.zip_with(increase, decrease, lambda gain, loss: gain - loss)


def _with_sums(grids: DataFrame) -> DataFrame:
    grid = F.col("grid")
    return grids.withColumns(
        {"decrease": class_decrease(grid), "increase": class_increase(grid)}
    )


def with_margins(grids: DataFrame) -> DataFrame:
    """Append the ``Decrease`` column and the three margin rows to each grid.

    The total change is the last element of the ``Increase`` row. The last two rows have no value
    in the new column, so they are one element shorter.
    """
    increase = F.col("increase")
    decrease = F.col("decrease")
    class_rows = F.zip_with(
        "grid", decrease, lambda row, loss: F.array_append(row, loss)
    )
    margin_rows = F.array(
        F.array_append(increase, array_sum(decrease)),
        decrease,
        net_change(increase, decrease),
    )
    extended = _with_sums(grids).withColumn("grid", F.concat(class_rows, margin_rows))
    return extended.select(*grids.columns)


def matrix_grids(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Build each raster's ``grid``, with margins, and total ``pixels`` from ``county_tables``."""
    cells = change_cells(tables, legend, measures)
    return with_margins(densify_cells(cells, legend.axis, totals=["pixels"]))


def grid_rows(grids: DataFrame, axis: ClassAxis) -> DataFrame:
    """Explode each ``grid`` into rows with ``row_ord``, ``row_label`` and ``amounts``."""
    keys = grids.drop("grid").columns
    # With a non-outer explode, Spark would recompute each grid to check whether it is empty.
    return (
        grids.select(*keys, F.posexplode_outer("grid").alias("row_index", "amounts"))
        .select(*keys, (F.col("row_index") + 1).alias("row_ord"), "amounts")
        .withColumn("row_label", axis.label("row_ord", MARGINS))
    )


def explode_grids(grids: DataFrame, axis: ClassAxis) -> DataFrame:
    """Explode each ``grid`` into one labelled row per position, with its ``acres_e4``."""
    return (
        grid_rows(grids, axis)
        .select("*", F.posexplode_outer("amounts").alias("col_index", "acres_e4"))
        .where(F.col("col_index").isNotNull())
        .withColumn("col_ord", F.col("col_index") + 1)
        .withColumn("col_label", axis.label("col_ord", [DECREASE]))
        .select(*grids.drop("grid").columns, *POSITION_COLUMNS, "acres_e4")
    )


def order_matrix(grids: DataFrame, axis: ClassAxis) -> DataFrame:
    """Explode grids into labelled rows with ``acres``, numbered in class order, margins last."""
    acres = e4_to_acres(F.col("acres_e4")).alias("acres")
    return explode_grids(grids, axis).select(*RASTER_KEYS, *POSITION_COLUMNS, acres)


def with_severity(positions: DataFrame, legend: Legend, condition: Column) -> DataFrame:
    """Add the matching rule's ``severity`` to each matrix position where ``condition`` is true."""
    rules = legend.rules.select(*CLASS_PAIR_KEYS, "severity").toDF(
        "row_ord", "col_ord", "severity"
    )
    joined = positions.join(rules, ["row_ord", "col_ord"], "left")
    return joined.select(
        *positions.columns, F.when(condition, F.col("severity")).alias("severity")
    )


def plain_matrices(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Build the long-format matrix of each raster in ``county_tables``, without flags."""
    return order_matrix(matrix_grids(tables, legend, measures), legend.axis)


def change_matrices(
    tables: DataFrame, legend: Legend, measures: Measures = Measures()
) -> DataFrame:
    """Return ``plain_matrices`` with a ``severity`` on positive-area cells that violate a rule."""
    return with_severity(
        plain_matrices(tables, legend, measures), legend, F.col("acres") > 0
    )


def count_positions(rows: DataFrame, axis: ClassAxis) -> int:
    """Return the total row count of the long-format matrices for the rasters in ``rows``."""
    positions_per_raster = (len(axis) + 1) ** 2 + 2 * len(axis)
    return rows.select(*RASTER_KEYS).distinct().count() * positions_per_raster


def class_margins(cells: DataFrame, axis: ClassAxis) -> DataFrame:
    """Return the decrease, increase and net change in acres per raster and class."""
    grids = _with_sums(densify_cells(cells, axis))
    net = net_change(F.col("increase"), F.col("decrease")).alias("net")
    per_class = F.arrays_zip(axis.positions().alias("ord"), "decrease", "increase", net)
    acre_cols = [
        e4_to_acres(F.col(m)).alias(f"{m}_acres")
        for m in ("decrease", "increase", "net")
    ]
    return grids.select(*RASTER_KEYS, F.inline(per_class)).select(
        *RASTER_KEYS, axis.label("ord").alias("cover_class"), *acre_cols
    )


def total_change(cells: DataFrame) -> DataFrame:
    """Sum each raster's ``change_cells`` into ``change_acres``."""
    return cells.groupBy(*RASTER_KEYS).agg(
        e4_to_acres(F.sum("acres_e4")).alias("change_acres")
    )


def flag_counts() -> list[Column]:
    """Return the ``n_invalid`` and ``n_unlikely`` aggregates, which count rows by severity."""
    return [
        F.count_if(F.col("severity") == severity).alias(f"n_{severity}")
        for severity in (INVALID, UNLIKELY)
    ]


def summed_total_change(acres: Column) -> Column:
    """Return the ``change_acres`` aggregate: the exact sum of long-format total-change cells."""
    total_e4 = sum_or_zero(acres_to_e4(acres), is_total_change())
    return e4_to_acres(total_e4).alias("change_acres")
