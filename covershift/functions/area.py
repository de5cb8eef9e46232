"""Conversions between pixel counts and acres.

Matrix cells have four decimal places. They are represented as integer ten-thousandths of an acre
(``acres_e4``), so marginal totals and differences are exact regardless of summation order.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factor used by the published change matrices; the exact value is 4046.8564224.
SQUARE_METRES_PER_ACRE = 4046.86

E4_PER_ACRE = 10_000
_SQUARE_METRES_PER_100_ACRES = round(SQUARE_METRES_PER_ACRE * 100)


def pixels_to_acres(pixels: Column, pixel_area_m2: float = 1.0) -> Column:
    """Convert a pixel count to acres without rounding."""
    return pixels * float(pixel_area_m2) / SQUARE_METRES_PER_ACRE


def min_pixels_per_acre(pixel_area_m2: float = 1.0) -> int:
    """Return the minimum number of pixels needed to cover an acre."""
    return math.ceil(SQUARE_METRES_PER_ACRE / pixel_area_m2)


def round_acres(pixels: Column, n_parts: Column, pixel_area_m2: float = 1.0) -> Column:
    """Convert ``pixels / n_parts`` to ``acres_e4``, rounding half to even.

    Returns 0 unless ``n_parts`` is positive. Whole hundreds of acres are computed first with
    integer division, which keeps the result exact where a single floating-point division would
    lose precision.
    """
    pixel_area = Fraction(pixel_area_m2).limit_denominator()
    area = pixels * pixel_area.numerator
    divisor = n_parts.cast("bigint") * (
        _SQUARE_METRES_PER_100_ACRES * pixel_area.denominator
    )
    scale = 100 * E4_PER_ACRE
    hundreds = F.call_function("div", area, divisor)
    remainder_e4 = F.rint(area % divisor * float(scale) / divisor).cast("bigint")
    return F.when(n_parts > 0, hundreds * scale + remainder_e4).otherwise(0)


def e4_to_acres(acres_e4: Column) -> Column:
    """Convert ten-thousandths of an acre to acres."""
    return acres_e4 / float(E4_PER_ACRE)


def acres_to_e4(acres: Column) -> Column:
    """Convert acres stored with four decimal places to integer ten-thousandths of an acre."""
    return F.rint(acres * E4_PER_ACRE).cast("bigint")


def sum_or_zero(col: Column | str, condition: Column | None = None) -> Column:
    """Sum ``col`` over the rows that match ``condition``, returning 0 if there are none."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.sum(col if condition is None else F.when(condition, col)), F.lit(0)
    )


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls in ``col`` with 0."""
    return F.coalesce(col, F.lit(0))
