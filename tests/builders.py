"""Builders for small test inputs. All counties, counts and files are synthetic."""

import struct
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covershift.operators.legend import Legend
from covershift.schemas import SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)
COUNTY = "alfa_10001"

CLASSES = [
    (1, "Water", "WAT"),
    (2, "Marsh", "MAR"),
    (3, "Grass", "GRA"),
    (4, "Road", "ROA"),
]
# An unchanged class uses its position as its code. A transition uses both positions as digits.
LABELS = {position: name for position, name, _ in CLASSES} | {
    10 * a[0] + b[0]: f"{a[1]} to {b[1]}" for a, b in product(CLASSES, repeat=2)
}
RULES = [
    (1, "invalid", "CC0000", "Marsh", "Grass"),
    (2, "invalid", "CC0000", "Grass", "Marsh"),
    (3, "unlikely", "FFEE00", "Road", "Grass"),
    (4, "unlikely", "FFEE00", "Grass", "Water"),
]
DEFAULT_DBF_FIELDS = (("Value", 10), ("Count", 22))
OLD_FIRST_PERIOD = ("2022ed", 2013, 2018)
NEW_FIRST_PERIOD = ("2024ed", 2013, 2018)
NEW_SECOND_PERIOD = ("2024ed", 2018, 2021)
THREE_RASTERS = (OLD_FIRST_PERIOD, NEW_FIRST_PERIOD, NEW_SECOND_PERIOD)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def lookup_rows(labels: dict[int, str | None]) -> list[tuple]:
    return [
        (code, label, line)
        for line, (code, label) in enumerate(labels.items(), start=1)
    ]


def rat_rows(
    counts, raster=NEW_FIRST_PERIOD, unit=COUNTY, tile=1, made_at=START
) -> list[tuple]:
    """Build the rows of one delivery from a dict or from (code, count) pairs."""
    pairs = counts.items() if isinstance(counts, dict) else counts
    return [(tile, unit, *raster, code, count, made_at) for code, count in pairs]


def fix_row(
    fix_id, counts, issued_at, raster=NEW_FIRST_PERIOD, unit=COUNTY, tile=1
) -> tuple:
    return (fix_id, tile, unit, *raster, issued_at, list(counts.items()))


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def legend(spark: SparkSession, labels=LABELS, classes=CLASSES, rules=RULES) -> Legend:
    return Legend(
        make_df(spark, "change_lookup", lookup_rows(labels)),
        make_df(spark, "cover_classes", classes) if classes else None,
        make_df(spark, "transition_rules", rules),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables as Parquet, with the default legend and all other tables empty."""
    default_tables = {
        "change_lookup": lookup_rows(LABELS),
        "cover_classes": CLASSES,
        "transition_rules": RULES,
    }
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        rows = (default_tables | tables).get(table_name, [])
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def rat_path(unit: str, edition: str, start_year: int, end_year: int) -> str:
    years = (
        f"{start_year}{end_year}_v2"
        if edition == "2022ed"
        else f"{start_year}_{end_year}"
    )
    return f"{edition}/{unit}/input/{unit}_landcoverchange_{years}.tif.vat.dbf"


def make_dbf(
    records, fields=DEFAULT_DBF_FIELDS, deleted=(), padding=0, end=b"\x1a"
) -> bytes:
    """Build a dBASE III file. ``deleted`` holds the indices of the records to mark as deleted."""
    records = list(records.items() if isinstance(records, dict) else records)
    widths = [width for _, width in fields]
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"N", width) for name, width in fields
    )
    header_length = 32 + len(descriptors) + 1 + padding
    header = struct.pack("<B3xIHH20x", 3, len(records), header_length, 1 + sum(widths))
    body = "".join(
        ("*" if index in deleted else " ")
        + "".join(
            str(value).rjust(width) for value, width in zip(values, widths, strict=True)
        )
        for index, values in enumerate(records)
    )
    return header + descriptors + b"\r" + bytes(padding) + body.encode("latin-1") + end


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect the last of ``columns`` into a dict keyed by the others. Keys must be unique."""
    rows = collect_tuples(df, *columns)
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows), "the key is not unique"
    return values_by_key
