"""Schemas and key columns of the input tables.

A *raster* is one edition's change map of one county between two years. It is mapped tile by tile,
and one tile of one raster is a *delivery*. Its attribute table counts the pixels of each *code*,
which represents a transition from an early to a late land-cover class.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

NEW_EDITION = "2024ed"
OLD_EDITION = "2022ed"
EDITIONS = (NEW_EDITION, OLD_EDITION)

RASTER_KEYS = ["unit_id", "edition", "early_year", "late_year"]
PERIOD_KEYS = ["unit_id", "early_year", "late_year"]
DELIVERY_KEYS = ["tile_id", *RASTER_KEYS]
ADJOINING_RASTER_KEYS = ["unit_id", "edition", "early_year", "middle_year", "late_year"]
# Operators represent a class pair as two ordinals on the class axis and add labels only at the end.
CLASS_PAIR_KEYS = ["from_ord", "to_ord"]

_DELIVERY_SCHEMA = (
    "tile_id bigint, unit_id string, edition string, early_year int, late_year int"
)

SCHEMAS = {
    "rat_rows": f"{_DELIVERY_SCHEMA}, code bigint, pixel_count bigint, made_at timestamp",
    "rat_files": "file_path string, modified_at timestamp, content binary",
    "rat_fixes": (
        f"fix_id bigint, {_DELIVERY_SCHEMA}, issued_at timestamp, "
        "entries array<struct<code: bigint, pixel_count: bigint>>"
    ),
    "change_lookup": "code bigint, label string, line_no bigint",
    "cover_classes": "ord bigint, class_name string, abbrev string",
    "transition_rules": (
        "rule_no bigint, severity string, color_hex string, from_name string, to_name string"
    ),
    "mapped_years": "unit_id string, t1 int, t2 int, t3 int",
    "map_tiles": "tile_id bigint, unit_id string, tile_x int, tile_y int, area_m2 double",
    "flag_reviews": (
        f"review_id bigint, {_DELIVERY_SCHEMA}, code bigint, reviewed_at timestamp, "
        "verdict string, note string"
    ),
    "qa_requests": (
        "request_id bigint, requested_at timestamp, unit_list string, list_path string, "
        "column_name string"
    ),
    "csv_files": "file_path string, modified_at timestamp, content string",
    "cover_chips": (
        "unit_id string, edition string, map_year int, chip_x int, chip_y int, "
        "pixels array<tinyint>"
    ),
    "ground_points": (
        "point_id bigint, unit_id string, map_year int, x bigint, y bigint, design string, "
        "seen_class string, seen_at timestamp"
    ),
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns in ``table``'s schema, or raise an error listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[table])
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(f"{table} does not match its schema: {'; '.join(mismatches)}")
    return df.select(*expected_types)
