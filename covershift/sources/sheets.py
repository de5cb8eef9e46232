"""Convert wide-format sheets to and from spreadsheet-compatible CSVs, one per county and sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from covershift.functions.arrays import with_pushdown_barrier
from covershift.functions.text import null_if_empty, quoted_name
from covershift.sources.exports import to_safe_file_name
from covershift.sources.spreadsheets import parse_header, read_records


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def _format_csv_field(field: StructField) -> Column:
    value = F.col(quoted_name(field.name))
    return (
        _quote_csv_field(value)
        if field.dataType == StringType()
        else value.cast("string")
    )


def build_sheet_files(df: DataFrame, sheet_name: Column) -> DataFrame:
    """Build one CSV file (``unit_id``, ``name``, ``content``) per county and ``sheet_name``.

    Each file has a header and all columns of ``df``, with rows sorted by ``row_ord``.
    """
    header = F.concat_ws(",", *[_quote_csv_field(F.lit(name)) for name in df.columns])
    line = F.array_join(F.array(*map(_format_csv_field, df.schema)), ",", "").alias(
        "line"
    )
    lines = F.sort_array(F.collect_list(F.struct("row_ord", "line")))["line"]
    return (
        df.select("unit_id", sheet_name.alias("name"), "row_ord", line)
        .groupBy("unit_id", "name")
        .agg(F.concat_ws("\r\n", header, lines, F.lit("")).alias("content"))
        .withColumn("name", F.concat(to_safe_file_name("name"), F.lit(".csv")))
    )


def read_sheets(files_df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Parse CSV files, matching the columns of ``schema`` by header name and casting their types.

    If a file is missing or lacks a column, the read fails with an error that includes its path.
    ``extra_cols`` are passed through from ``files_df``.
    """
    missing_cols = F.array_except(F.lit(schema.names), parse_header())
    error_msg = F.concat(
        "file_path", F.lit(" lacks the columns "), F.array_join(missing_cols, ", ")
    )
    validated = F.when(F.size(missing_cols) == 0, F.col("content")).otherwise(
        F.raise_error(error_msg)
    )
    text_df = files_df.withColumn(
        "content", F.coalesce(F.col("content").cast("string"), F.lit(""))
    )
    headers = {f"field_{index}": name for index, name in enumerate(schema.names)}

    def cast_field(text: Column, field: StructField) -> Column:
        value = (
            text
            if field.dataType == StringType()
            else null_if_empty(text).cast(field.dataType)
        )
        return value.alias(field.name)

    records_df = read_records(
        text_df.select(*extra_cols, with_pushdown_barrier(validated).alias("content")),
        **headers,
    )
    return records_df.select(*extra_cols, *map(cast_field, map(F.col, headers), schema))
