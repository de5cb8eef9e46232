"""Parse dBASE III raster attribute tables with Spark string functions.

The input is any batch or streaming DataFrame with ``file_path`` and binary ``content``. Each file
is validated before decoding, so malformed content cannot fail a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import (
    array_sum,
    bind,
    with_pushdown_barrier,
    make_struct,
)
from covershift.functions.paths import RAT_SUFFIX, parse_raster_path
from covershift.functions.text import parse_bigint

# Output column -> attribute table field, for the transition code and its pixel count.
FIELDS = {"code": "Value", "pixel_count": "Count"}

OK = "ok"
IGNORED = "ignored"
MISSING = "missing"
UNREADABLE = "unreadable"

_VERSION = 3
_HEADER_BYTES = 32
_DELETED_FLAG = "*"
# A field descriptor is 32 bytes: the name in the first 11 and the width in the 17th. A carriage
# return terminates the list.
_FIELD_DESCRIPTOR_PATTERN = r"(?s)\G[^\r].{31}"


def _read_uint_le(offset: int, width: int) -> Column:
    """Read a little-endian unsigned integer at byte ``offset`` of ``content``."""
    big_endian_bytes = [
        F.substring("content", offset + byte, 1) for byte in range(width, 0, -1)
    ]
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).try_cast("bigint")


def _read_text(offset: Column, length: Column) -> Column:
    """Decode a byte range of ``content`` as ISO-8859-1, one character per byte."""
    raw_bytes = F.substring("content", (offset + 1).cast("int"), length.cast("int"))
    return F.decode(raw_bytes, "ISO-8859-1")


def _find_field(descriptors: Column, name: str) -> Column:
    """Return the ``start`` and ``width`` of a record's first field named ``name``, or null."""
    names = F.transform(
        descriptors, lambda d: F.substring_index(F.substring(d, 1, 11), "\0", 1)
    )
    widths = F.transform(descriptors, lambda d: F.ascii(F.substring(d, 17, 1)))
    position = F.array_position(names, name).cast("int")
    start = 2 + array_sum(F.slice(widths, 1, position - 1), "int")
    return F.when(
        position > 0, make_struct(start=start, width=F.element_at(widths, position))
    )


def _file_status(is_unreadable: Column) -> Column:
    size = F.length("content")
    declared_size = F.col("header_length") + F.col("n_records") * F.col("record_length")
    return (
        F.when(is_unreadable, UNREADABLE)
        .when(size.isNull(), MISSING)
        .when(~F.col("file_path").endswith(RAT_SUFFIX), IGNORED)
        .when(F.col("raster").isNull(), "bad_path")
        .when(size == 0, "empty")
        .when(_read_uint_le(0, 1) != _VERSION, "not_dbf")
        .when((size < _HEADER_BYTES) | (size < declared_size), "truncated")
        .when(
            F.col("fields.code").isNull() | F.col("fields.pixel_count").isNull(),
            "missing_field",
        )
        .otherwise(OK)
    )


def _parse_active_record(text: Column, index: Column) -> Column:
    values = {
        name: F.substring(
            text, F.col(f"fields.{name}.start"), F.col(f"fields.{name}.width")
        )
        for name in FIELDS
    }
    return F.when(
        ~text.startswith(_DELETED_FLAG), make_struct(record_no=index + 1, **values)
    )


def parse_dbf_files(files_df: DataFrame) -> DataFrame:
    """Validate each file and replace its ``content`` with the parsed records.

    ``status`` is the first match among ``unreadable`` (if ``files_df`` has that column),
    ``missing`` (null content), ``ignored`` (other file type), ``bad_path``, ``empty``,
    ``not_dbf``, ``truncated``, ``missing_field`` and ``ok``. ``n_live``, ``n_deleted`` and
    ``records`` are null unless the status is ``ok``.
    """
    is_unreadable = (
        F.col(UNREADABLE) if UNREADABLE in files_df.columns else F.lit(False)
    )
    header_cols = {
        "n_records": _read_uint_le(4, 4),
        "header_length": _read_uint_le(8, 2),
        "record_length": _read_uint_le(10, 2),
    }
    n_records, header_length, record_length = map(F.col, header_cols)
    header = _read_text(F.lit(_HEADER_BYTES), header_length - _HEADER_BYTES)
    fields = bind(
        F.regexp_extract_all(header, F.lit(_FIELD_DESCRIPTOR_PATTERN), 0),
        lambda descs: make_struct(
            **{name: _find_field(descs, field) for name, field in FIELDS.items()}
        ),
    )
    pattern = F.format_string("(?s).{%d}", F.greatest(record_length, F.lit(1)))
    raw_records = F.regexp_extract_all(
        _read_text(header_length, n_records * record_length), pattern, 0
    )
    records = F.when(
        F.col("status") == OK,
        F.array_compact(F.transform(raw_records, _parse_active_record)),
    )
    n_live = F.array_size("records").cast("bigint")
    return (
        files_df.withColumns(header_cols)
        .withColumn(
            "raster", with_pushdown_barrier(parse_raster_path(F.col("file_path")))
        )
        .withColumn("fields", fields)
        .withColumn("status", with_pushdown_barrier(_file_status(is_unreadable)))
        .withColumn("records", with_pushdown_barrier(records))
        .select(
            *files_df.drop("content", UNREADABLE).columns,
            "status",
            F.length("content").cast("bigint").alias("n_bytes"),
            n_live.alias("n_live"),
            (n_records - n_live).alias("n_deleted"),
            "raster",
            "records",
        )
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the path and status of attribute table files that ``parse_dbf_files`` rejected."""
    return parsed_df.where(~F.col("status").isin(OK, IGNORED)).select(
        "file_path", "status"
    )


def read_rats(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_dbf_files`` into one row per non-deleted record.

    Rows have the raster columns, ``record_no``, ``code`` and ``pixel_count``. Non-integer values
    become null, and their records are kept.
    """
    records_df = parsed_df.select("raster.*", F.inline("records"))
    return records_df.withColumns({name: parse_bigint(F.col(name)) for name in FIELDS})
