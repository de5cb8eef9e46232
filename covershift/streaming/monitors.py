"""Streaming monitors. Each takes input streams and an output directory and maintains a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from covershift.functions.area import (
    e4_to_acres,
    pixels_to_acres,
    round_acres,
    sum_or_zero,
)
from covershift.functions.labels import INVALID, UNLIKELY, extract_state_fips
from covershift.functions.text import normalize_verdict
from covershift.functions.years import years_in_order
from covershift.operators import progress
from covershift.operators.fixes import get_latest_fixes
from covershift.operators.legend import Legend
from covershift.operators.report import file_checks
from covershift.operators.skew import broadcast_if_small
from covershift.schemas import DELIVERY_KEYS, CLASS_PAIR_KEYS, RASTER_KEYS
from covershift.session import cached, materialize
from covershift.settings import AREA_MEASURES, CELL_MEASURES, Measures
from covershift.sources import dbase
from covershift.sources.store import Layout, StoredTable
from covershift.streaming.feeds import run_available_now

_SECONDS_PER_DAY = 86_400
_MASK_BITS = 64


@dataclass(frozen=True)
class Monitor:
    """A stream writer that can be started with any trigger, and its target table."""

    writer: DataStreamWriter
    table: StoredTable

    def catch_up(self) -> DataFrame:
        """Start or resume the stream, process all available input, then stop and read the table."""
        run_available_now(self.writer)
        return self.table.read()


def _table(
    schema_df: DataFrame, path: str, key: Sequence[str], measures: Mapping | None = None
) -> StoredTable:
    """Return a monitor's target table, which reads as empty until a batch is committed.

    Stored rows are only recomputed on new input, so ``measures`` cannot change on resume.
    """
    schema = schema_df.schema.toDDL()
    table = StoredTable(
        schema_df.sparkSession, path, key, (), Layout.FLAT, schema, measures=measures
    )
    return table.require_same_measures()


def _build_batch_writer(
    stream: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build an idempotent writer. ``write_batch`` must commit to ``table`` as its last step."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            write_batch(batch_df, batch_id)
        else:
            # The batch is already committed, but it must still run to advance the streaming state.
            batch_df.write.save(format="noop", mode="append")

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .foreachBatch(process_batch)
    )


def _upsert(
    updates: DataFrame, path: str, key: Sequence[str], measures: Mapping | None = None
) -> Monitor:
    table = _table(updates, path, key, measures)
    return Monitor(
        _build_batch_writer(
            updates,
            table,
            lambda rows, batch_id: table.replace(rows, batch_id=batch_id),
        ),
        table,
    )


def _count_distinct_places(codes: DataFrame) -> Column:
    """Return a bitmask aggregate that counts distinct ``place`` values of ``codes`` per group."""
    code_index = F.col("place")
    max_index = codes.agg(F.max("place")).first()[0] or 0
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), code_index % _MASK_BITS)
    masks = [
        F.bit_or(
            F.when(code_index.between(offset, offset + _MASK_BITS - 1), bit).otherwise(
                0
            )
        )
        for offset in range(0, max_index + 1, _MASK_BITS)
    ]
    return sum(map(F.bit_count, masks))


def change_cells(
    rows: DataFrame, legend: Legend, out_dir: str, measures: Measures = Measures()
) -> Monitor:
    """Track the area and severity of every change-matrix cell that has received a pixel count.

    A cell's value is a mean, so it can also decrease, even to 0. Its state is fixed-size:
    the pixel total plus a bitmask of the codes seen so far.
    """
    code_index = (
        F.row_number().over(Window.partitionBy(*CLASS_PAIR_KEYS).orderBy("code")) - 1
    )
    codes = broadcast_if_small(legend.change_codes.withColumn("place", code_index))
    n_codes = _count_distinct_places(codes)
    divisor = n_codes if measures.shared_codes == "mean" else F.least(n_codes, F.lit(1))
    severity = F.when(F.col("acres") > 0, F.col("severity")).alias("severity")
    cells = (
        rows.where(F.col("pixel_count").isNotNull())
        .join(codes, "code")
        .groupBy(*RASTER_KEYS, *CLASS_PAIR_KEYS)
        .agg(
            round_acres(F.sum("pixel_count"), divisor, measures.pixel_area_m2).alias(
                "acres_e4"
            )
        )
        .join(legend.rules, CLASS_PAIR_KEYS, "left")
        .withColumn("acres", e4_to_acres(F.col("acres_e4")))
        .select(*RASTER_KEYS, *legend.axis.pair_labels(), "acres", severity)
    )
    key = [*RASTER_KEYS, "from_class", "to_class"]
    return _upsert(cells, f"{out_dir}/change_cells", key, measures.only(CELL_MEASURES))


def invalid_alerts(
    rows: DataFrame, legend: Legend, out_dir: str, pixel_area_m2: float = 1.0
) -> Monitor:
    """Emit one alert per distinct row that has pixels in an invalid transition.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, while an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    alerts = (
        rows.where(F.col("pixel_count") > 0)
        .join(legend.ruled_codes.where(F.col("severity") == INVALID), "code")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*rows.columns, *CLASS_PAIR_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .withColumn("acres", pixels_to_acres(F.col("pixel_count"), pixel_area_m2))
        .select(*rows.columns, *legend.axis.pair_labels(), "acres")
    )
    measures = Measures(pixel_area_m2).only(AREA_MEASURES)
    table = _table(alerts, f"{out_dir}/invalid_alerts", rows.columns, measures)
    return Monitor(_build_batch_writer(alerts, table, table.append), table)


def daily_deliveries(rows: DataFrame, legend: Legend, out_dir: str) -> Monitor:
    """Aggregate row, pixel and suspicious pixel counts by UTC day, state and edition."""
    epoch_day = F.floor(F.unix_seconds("made_at") / _SECONDS_PER_DAY).cast("int")
    suspicious_pixels = F.col("invalid_pixels") + F.col("unlikely_pixels")
    daily_totals = (
        rows.join(legend.ruled_codes, "code", "left")
        .groupBy(
            F.date_from_unix_date(epoch_day).alias("made_on"),
            extract_state_fips().alias("state"),
            "edition",
        )
        .agg(
            F.count("*").alias("n_rows"),
            sum_or_zero("pixel_count").alias("pixels"),
            *[
                sum_or_zero("pixel_count", F.col("severity") == level).alias(
                    f"{level}_pixels"
                )
                for level in (INVALID, UNLIKELY)
            ],
        )
        .withColumn("suspicious_share", F.try_divide(suspicious_pixels, "pixels"))
    )
    return _upsert(
        daily_totals, f"{out_dir}/daily_deliveries", ["made_on", "state", "edition"]
    )


def county_readiness(
    rows: DataFrame, tiles: DataFrame, years: DataFrame, out_dir: str
) -> Monitor:
    """Track how many expected deliveries each county has received, and when the last arrived."""
    plan = progress.delivery_plan(tiles, years.where(years_in_order()))
    updates = progress.readiness_updates(rows, broadcast_if_small(plan))
    monitor = _upsert(updates, f"{out_dir}/county_readiness", ["unit_id"])
    if not monitor.table.exists():
        monitor.table.overwrite(progress.initial_readiness(plan))
    return monitor


def delivery_sessions(
    rows: DataFrame, out_dir: str, gap_hours: int = progress.SESSION_GAP_HOURS
) -> Monitor:
    """Sessionize deliveries by county and edition. A late-arriving row may merge two sessions."""
    updates = progress.session_updates(rows, gap_hours)
    table = _table(
        updates, f"{out_dir}/delivery_sessions", [*progress.SERIES_KEYS, "started_at"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        table.replace(
            batch_df.where(F.col("n_rows") > 0), covering=batch_df, batch_id=batch_id
        )

    return Monitor(_build_batch_writer(updates, table, write_batch), table)


def corrected_rows(fixes: DataFrame, out_dir: str) -> Monitor:
    """Maintain the entries of the latest fix for each delivery.

    Withdrawals stay in the streaming state, so an older fix cannot restore a withdrawn delivery.
    """

    def explode_entries(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("entries").alias("index", "entry")).select(
            *DELIVERY_KEYS,
            (F.col("index") + 1).alias("entry_no"),
            "fix_id",
            "issued_at",
            "entry.*",
        )

    latest_fixes = get_latest_fixes(fixes)
    table = _table(
        explode_entries(latest_fixes), f"{out_dir}/corrected_rows", DELIVERY_KEYS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        table.replace(explode_entries(batch_df), covering=batch_df, batch_id=batch_id)

    return Monitor(_build_batch_writer(latest_fixes, table, write_batch), table)


def fix_turnaround(reviews: DataFrame, fixes: DataFrame, out_dir: str) -> Monitor:
    """Match each confirmed error to the first fix issued in response, if any."""
    responses = progress.review_response_updates(
        reviews.where(normalize_verdict() == "error"), fixes
    )
    return _upsert(responses, f"{out_dir}/fix_turnaround", ["review_id"])


def checked_files(
    files: DataFrame, legend: Legend, out_dir: str, measures: Measures = Measures()
) -> Monitor:
    """Record total change and flags per readable file. Route the rest to ``unreadable_files``."""

    def check_readable_files(parsed_files: DataFrame) -> DataFrame:
        readable_files = parsed_files.where(F.col("status") == dbase.OK)
        return file_checks(
            readable_files, dbase.read_rats(readable_files), legend, measures
        )

    parsed_files = dbase.parse_dbf_files(files)
    cell_measures = measures.only(CELL_MEASURES)
    results_table = _table(
        check_readable_files(parsed_files),
        f"{out_dir}/checked_files",
        ["file_path"],
        cell_measures,
    )
    rejected_table = _table(
        dbase.rejected_files(parsed_files), f"{out_dir}/unreadable_files", ["file_path"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_table.append(dbase.rejected_files(batch_df), batch_id)
            results_table.append(check_readable_files(batch_df), batch_id)

    return Monitor(
        _build_batch_writer(parsed_files, results_table, write_batch), results_table
    )
