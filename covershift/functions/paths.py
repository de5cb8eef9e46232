"""Where a raster's attribute table lies in the input folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.schemas import OLD_EDITION

# File naming convention used by the map producers:
#   {edition}/{unit}/input/{unit}_landcoverchange_{early}_{late}.tif.vat.dbf
# The old edition formats the years as {early}{late}_v2.
RAT_SUFFIX = ".tif.vat.dbf"
_PATH_FORMAT = "%1$s/%2$s/input/%2$s_landcoverchange_%3$s" + RAT_SUFFIX
_PATH_PATTERN = r"\A([^/]+)/([^/]+)/input/\2_landcoverchange_(\d{4})(?:_(\d{4})|(\d{4})_v2)\.tif\.vat\.dbf\z"


def rat_path() -> Column:
    """Build the attribute table path for the row's raster."""
    years = F.when(
        F.col("edition") == OLD_EDITION,
        F.format_string("%d%d_v2", "early_year", "late_year"),
    ).otherwise(F.format_string("%d_%d", "early_year", "late_year"))
    return F.format_string(_PATH_FORMAT, "edition", "unit_id", years)


def parse_raster_path(path: Column) -> Column:
    """Parse a path into a raster key struct, or null if it violates the naming convention."""
    edition, unit_id, early, late, old_late = (
        F.regexp_extract(path, _PATH_PATTERN, group) for group in range(1, 6)
    )
    late = F.when(edition == OLD_EDITION, old_late).otherwise(late).try_cast("int")
    raster = make_struct(
        unit_id=unit_id,
        edition=edition,
        early_year=early.try_cast("int"),
        late_year=late,
    )
    return F.when(late.isNotNull(), raster)


def extract_input_folder(path: Column) -> Column:
    """Extract the ``{edition}/{unit}/input/`` path prefix, or an empty string if there is none."""
    return F.regexp_extract(path, r"\A[^/]*/[^/]*/input/", 0)
