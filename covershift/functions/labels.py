"""Report labels and the column expressions that build and parse them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row, column and sheet titles of a county report.
INCREASE = "Increase"
DECREASE = "Decrease"
NET_CHANGE = "Net Change"
TOTAL_ACRES = "Total Acres"
TOTALS_SHEET = "LC_Totals"
MARGINS = (INCREASE, DECREASE, NET_CHANGE)

INVALID = "invalid"
UNLIKELY = "unlikely"
ALL_STATES = "ALL"

_MATRIX_SHEET_PATTERN = r"(?s)\A(\d{4})-(\d{4})-(.*)\z"


def extract_state_fips(unit_id: Column | str = "unit_id") -> Column:
    """Extract the two-digit state prefix of a county's five-digit FIPS code."""
    return F.substring(unit_id, 6, 2)


def explode_state_and_region(state: Column) -> Column:
    """Explode each row into one row for its ``state`` and one for the region-wide rollup."""
    return F.explode(F.array(state, F.lit(ALL_STATES))).alias("state")


def totals_label(
    year: Column, early_year: Column, late_year: Column, edition: Column
) -> Column:
    """Build the totals label for one year of a raster, such as ``2018_1418_2024ed``."""
    period = F.concat(
        *[F.substring(y.cast("string"), -2, 2) for y in (early_year, late_year)]
    )
    return F.concat_ws("_", year.cast("string"), period, edition)


def report_label(edition: Column, other_edition: Column | None = None) -> Column:
    """Build the sheet name for the row's period.

    For example, ``2014-2018-2024ed`` for a matrix, or ``2014-2018_2024ed-2022ed`` for the
    difference from ``other_edition``.
    """
    period = F.concat_ws(
        "-", F.col("early_year").cast("string"), F.col("late_year").cast("string")
    )
    if other_edition is None:
        return F.concat_ws("-", period, edition)
    return F.concat_ws("_", period, F.concat_ws("-", edition, other_edition))


def parse_report_label(sheet: Column) -> list[Column]:
    """Parse a matrix sheet name into ``edition``, ``early_year`` and ``late_year`` columns."""
    early, late, edition = (
        F.regexp_extract(sheet, _MATRIX_SHEET_PATTERN, group) for group in (1, 2, 3)
    )
    return [
        edition.alias("edition"),
        early.cast("int").alias("early_year"),
        late.cast("int").alias("late_year"),
    ]


def is_matrix_sheet(sheet: Column | str = "sheet") -> Column:
    """Check whether ``sheet`` names a change matrix rather than a difference or totals sheet."""
    return F.rlike(sheet, F.lit(_MATRIX_SHEET_PATTERN))


def is_total_change() -> Column:
    """Check whether the row is the matrix's grand total cell, the raster's total change."""
    return (F.col("row_label") == INCREASE) & (F.col("col_label") == DECREASE)
