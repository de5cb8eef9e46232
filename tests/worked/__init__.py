"""Small synthetic inputs with expected results calculated by hand from each job's specification.

Each example is a function named after its job that returns the input tables and expected rows.
The digits of a change code are its class positions: 1 Water, 2 Marsh, 3 Grass and 4 Road.
"""

from tests import builders
from tests.builders import (
    COUNTY,
    NEW_FIRST_PERIOD,
    NEW_SECOND_PERIOD,
    OLD_FIRST_PERIOD,
    rat_rows,
)

M2_PER_ACRE = 4046.86
FIFTY_ACRES_IN_PIXELS = 202_343  # pixels in exactly fifty acres
OTHER_COUNTY = "brav_10003"
NEW, OLD, SECOND = (
    (COUNTY, *raster)
    for raster in (NEW_FIRST_PERIOD, OLD_FIRST_PERIOD, NEW_SECOND_PERIOD)
)
PERIOD = (COUNTY, 2013, 2018)
LOOKUP = builders.lookup_rows(
    builders.LABELS
    | {123: "Marsh to Grass", 143: "Road to Grass", 80: "Grass to Lava", 81: None}
)


def make_tile_rows(new=(), old=(), second=(), unit=COUNTY, number=1) -> list[tuple]:
    """Build ``rat_rows`` records from one tile's pixel counts in a county's three rasters."""
    raster_counts = (
        (new, NEW_FIRST_PERIOD),
        (old, OLD_FIRST_PERIOD),
        (second, NEW_SECOND_PERIOD),
    )
    return [
        row
        for counts, raster in raster_counts
        for row in rat_rows(counts, raster, unit, number)
    ]
