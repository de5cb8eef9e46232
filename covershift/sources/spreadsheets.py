"""Parse manually maintained CSV spreadsheets: code lookups, mapped years and county lists.

Column order varies between files, but Spark's CSV source maps columns by position for all files in
a read. Files are therefore loaded as rows of ``file_path`` and ``content``, then parsed into
records and fields according to RFC 4180.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covershift.functions.arrays import bind, with_pushdown_barrier
from covershift.functions.text import parse_year, null_if_empty, parse_bigint
from covershift.operators.skew import salted_join

# Output column to CSV header mappings for the two spreadsheet types.
LOOKUP_COLUMNS = {"code": "value", "label": "class"}
YEAR_COLUMNS = {"unit_id": "co_fips", "t1": "T1", "t2": "T2", "t3": "T3"}

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as rows of ``file_path``, ``modified_at`` and ``content``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def _content_without_bom() -> Column:
    return F.regexp_replace("content", "\\A\ufeff", "")


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)"({_QUOTED_TEXT_PATTERN})"?+(.*)', group)
        for group in (1, 2)
    )
    unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header() -> Column:
    """Parse the column names from ``content``, skipping any byte-order mark and empty lines."""
    return _fields(F.regexp_extract(_content_without_bom(), _RECORD_PATTERN, 0))


def read_records(files: DataFrame, **columns: str) -> DataFrame:
    """Return one row per data record, with a 1-based ``line_no`` and ``columns`` as strings.

    Each keyword argument maps an output column to its CSV header. Missing fields become empty
    strings. Files missing any requested column produce no rows.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    required_headers = F.lit(list(columns.values()))
    positions = bind(
        parse_header(),
        lambda names: F.transform(
            required_headers, lambda h: F.array_position(names, h)
        ),
    )
    records = F.regexp_extract_all(_content_without_bom(), F.lit(_RECORD_PATTERN), 0)
    value_cols = [
        F.coalesce(F.get("_fields", F.col("_places")[index] - 1), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    valid_file_records = F.when(F.array_min("_places") > 0, records)
    return (
        files.withColumn("_places", positions.cast("array<int>"))
        .select(
            *passthrough_cols,
            "_places",
            F.posexplode(valid_file_records).alias("line_no", "_record"),
        )
        .where(F.col("line_no") > 0)
        .withColumn("_fields", with_pushdown_barrier(_fields(F.col("_record"))))
        .select(*passthrough_cols, "line_no", *value_cols)
    )


def find_files_missing_columns(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Return ``file_path`` and ``missing_columns`` for the files that ``read_records`` skips."""
    missing_headers = F.array_except(F.lit(list(columns.values())), parse_header())
    return files.select(
        "file_path", F.array_join(missing_headers, ",").alias("missing_columns")
    ).where(F.col("missing_columns") != "")


def read_lookup(files: DataFrame) -> DataFrame:
    """Parse code lookup files into records with a ``code``, ``label`` and ``status``.

    The status is ``bad_code``, ``repeated_code`` (the code appears earlier in the file) or ``ok``.
    """
    first_line = F.min("line_no").over(Window.partitionBy("file_path", "code"))
    status = (
        F.when(F.col("code").isNull(), "bad_code")
        .when(F.col("line_no") > first_line, "repeated_code")
        .otherwise("ok")
    )
    return (
        read_records(files.select("file_path", "content"), **LOOKUP_COLUMNS)
        .withColumns(
            {
                "code": parse_bigint(F.col("code")),
                "label": null_if_empty(F.col("label")),
            }
        )
        .withColumn("status", status)
    )


def read_unit_years(files: DataFrame) -> DataFrame:
    """Parse mapped-year files into typed records, with a ``reason`` for each invalid record.

    ``t3`` is optional. ``as_sent`` preserves the three raw year values.
    """
    year_cols = ["t1", "t2", "t3"]
    t1, t2, t3 = map(F.col, year_cols)
    reason = (
        F.when(F.col("unit_id") == "", "no_county")
        .when(
            t1.isNull() | t2.isNull() | (t3.isNull() & (F.col("as_sent")[2] != "")),
            "bad_year",
        )
        .when((t1 >= t2) | (t2 >= t3), "years_out_of_order")
    )
    return (
        read_records(files, **YEAR_COLUMNS)
        .withColumns(
            {
                "as_sent": F.array(*year_cols),
                **{c: parse_year(F.col(c)) for c in year_cols},
            }
        )
        .withColumn("reason", reason)
    )


def read_units(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the distinct ``unit_id`` values for each request, without normalizing them.

    A CSV file and column take precedence over a comma-separated ``unit_list``. A request with no
    IDs gets one row with an empty ID and a ``failure``: ``no_file``, ``no_column`` or ``no_units``.
    """
    join_keys = ["list_path", "column_name"]
    uses_file = F.coalesce(
        (F.col("list_path") != "") & (F.col("column_name") != ""), F.lit(False)
    )
    # Parse each file once per requested column, regardless of how many requests reference it.
    requested_files = (
        requests.where(uses_file)
        .select(*join_keys)
        .distinct()
        .join(
            files.select(F.col("file_path").alias("list_path"), "content"), "list_path"
        )
        .withColumn(
            "place",
            with_pushdown_barrier(
                F.array_position(parse_header(), F.col("column_name"))
            ),
        )
    )
    records = F.filter(
        F.regexp_extract_all(_content_without_bom(), F.lit(_RECORD_PATTERN), 0),
        lambda _, index: index > 0,
    )
    column_values = F.transform(
        records, lambda r: F.get(_fields(r), (F.col("place") - 1).cast("int"))
    )
    ids_by_column = requested_files.select(
        *join_keys, "place", F.array_distinct(column_values).alias("ids")
    )
    file_requests = salted_join(
        requests.where(uses_file), ids_by_column, join_keys, ["request_id"], "left"
    )
    inline_requests = requests.where(~uses_file).withColumn(
        "ids", F.split("unit_list", ",")
    )
    failure = (
        F.when(uses_file & F.col("place").isNull(), "no_file")
        .when(F.col("place") == 0, "no_column")
        .when(F.col("unit_id").isNull(), "no_units")
    )
    unit_ids = F.array_distinct(F.filter("ids", lambda unit_id: unit_id != ""))
    return (
        file_requests.unionByName(inline_requests, allowMissingColumns=True)
        .withColumn("unit_id", F.explode_outer(unit_ids))
        .select("request_id", "unit_id", failure.alias("failure"))
        .fillna({"unit_id": ""})
    )
