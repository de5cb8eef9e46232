"""Derive expected rasters and periods from a county's mapped years ``t1``, ``t2`` and ``t3``."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.schemas import NEW_EDITION, OLD_EDITION

# The mapped years that each edition covers.
EDITION_YEARS = {NEW_EDITION: ("t1", "t2", "t3"), OLD_EDITION: ("t1", "t2")}


def years_in_order(
    edition_years: Mapping[str, Sequence[str]] = EDITION_YEARS,
) -> Column:
    """Check that every edition's years are non-null and strictly increasing. Never returns null."""
    year_pairs = sorted(
        {pair for years in edition_years.values() for pair in pairwise(years)}
    )
    return F.coalesce(
        reduce(and_, [F.col(a) < F.col(b) for a, b in year_pairs]), F.lit(False)
    )


def expected_rasters(
    edition_years: Mapping[str, Sequence[str]] = EDITION_YEARS,
) -> Column:
    """Build an array of the county's distinct (``edition``, ``early_year``, ``late_year``) structs.

    Each edition's consecutive years are paired in listed order. Pairs with a null year are skipped.
    """
    rasters = [
        make_struct(
            edition=edition, early_year=F.col(early_col), late_year=F.col(late_col)
        )
        for edition, years in edition_years.items()
        for early_col, late_col in pairwise(years)
    ]
    return F.array_distinct(
        F.filter(
            F.array(*rasters),
            lambda r: r.early_year.isNotNull() & r.late_year.isNotNull(),
        )
    )


def matches_period(early_col: str, late_col: str) -> Column:
    """Check whether the row's period matches the county years in ``early_col`` and ``late_col``."""
    return (F.col("early_year") == F.col(early_col)) & (
        F.col("late_year") == F.col(late_col)
    )


def is_expected_raster() -> Column:
    """Check whether the raster is in its county's ``expected_rasters``. Never returns null."""
    is_expected = F.lit(False)
    for edition, years in EDITION_YEARS.items():
        for early_col, late_col in pairwise(years):
            is_expected |= (F.col("edition") == edition) & matches_period(
                early_col, late_col
            )
    return F.coalesce(is_expected, F.lit(False))


def period_name() -> Column:
    """Label the period ``T1-T2`` or ``T2-T3`` for comparison across counties; null if neither."""
    return F.when(matches_period("t1", "t2"), "T1-T2").when(
        matches_period("t2", "t3"), "T2-T3"
    )
