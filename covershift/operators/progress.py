"""Streaming delivery progress: activity sessions, county readiness and responses to reported errors.

Each operator takes a stream and keeps its history in Spark's keyed state, so the cost of a
micro-batch depends only on its own rows. Per-key state does not grow with the row count: it covers
one county's sessions, one block of tiles, or one day of one delivery.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from covershift.functions.area import coalesce_zero
from covershift.functions.arrays import bind, with_pushdown_barrier
from covershift.operators.accounting import expected_deliveries
from covershift.operators.skew import balanced_join
from covershift.schemas import DELIVERY_KEYS
from covershift.session import materialize

SERIES_KEYS = ["unit_id", "edition"]
SESSION_GAP_HOURS = 6
RESPONSE_WINDOW_DAYS = 30
BLOCK_SIDE = 16

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_SESSION_COLUMNS = ["start", "end", "n_rows", "pixels"]
_BLOCK_KEYS = ["unit_id", "block_x", "block_y"]
_PRE_AGGREGATE_ROWS = 2**18


def _bucket_index(value: Column, size: int) -> Column:
    """Return the bucket index of an integer, using floor division by ``size``."""
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size))


def _pre_aggregate(
    df: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Apply map-side aggregation, which Spark skips before shuffling to a stateful operator.

    Each keyword argument maps a column name to ``min``, ``max`` or ``sum``.
    """
    keys, agg_names = list(keys), [
        f"{name}_{function}" for name, function in aggregations.items()
    ]

    def aggregate_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(keys, use_threads=False)
        table = groups.aggregate(list(aggregations.items())).select([*keys, *agg_names])
        return table.rename_columns([*keys, *aggregations]).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _PRE_AGGREGATE_ROWS:
                yield from aggregate_batches(buffer)
                buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    df = df.select(*keys, *aggregations)
    return df.mapInArrow(
        aggregate_partition, ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    )


def _read_state_array(state: GroupState, n_columns: int) -> np.ndarray:
    """Deserialize group state into a 2D int64 array, which is empty if no state exists."""
    return np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, n_columns
    )


def merge_intervals(intervals: np.ndarray, gap: int) -> np.ndarray:
    """Merge ``(start, end, *totals)`` rows that overlap or are within ``gap``, summing the totals."""
    intervals = intervals[np.argsort(intervals[:, 0])]
    starts, ends = intervals[:, 0], intervals[:, 1]
    offsets = np.flatnonzero(
        np.append(True, starts[1:] - np.maximum.accumulate(ends)[:-1] > gap)
    )
    sums = np.add.reduceat(intervals[:, 2:], offsets)
    return np.column_stack([starts[offsets], np.maximum.reduceat(ends, offsets), sums])


def session_updates(df: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessionize ``df`` and emit the sessions created or updated by each micro-batch.

    If a session is merged into another or its start moves earlier, a tombstone with ``n_rows`` of 0
    is emitted for its previous start time.
    """
    gap = gap_hours * _MICROS_PER_HOUR
    event_time = F.unix_micros("made_at")

    def update_sessions(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        previous = sessions = _read_state_array(state, len(_SESSION_COLUMNS))
        for batch in batches:
            sessions = merge_intervals(
                np.vstack([sessions, batch[_SESSION_COLUMNS].to_numpy()]), gap
            )
        state.update((sessions.tobytes(),))
        previous_counts = {start: n_rows for start, _, n_rows, _ in previous.tolist()}
        changed = [
            row
            for row in sessions.tolist()
            if previous_counts.pop(row[0], None) != row[2]
        ]
        tombstones = [[start, start, 0, 0] for start in previous_counts]
        yield pd.DataFrame(
            [[*key, *row] for row in changed + tombstones],
            columns=SERIES_KEYS + _SESSION_COLUMNS,
        )

    # Rows in the same gap-sized time bucket always share a session, so they can be pre-aggregated.
    session_cols = {
        "start": event_time,
        "end": event_time,
        "n_rows": F.lit(1),
        "pixels": coalesce_zero("pixel_count"),
    }
    events = df.withColumns(
        {name: value.cast("bigint") for name, value in session_cols.items()}
    )
    events = events.withColumn("stretch", _bucket_index(event_time, gap))
    schema = ", ".join(
        ["unit_id string, edition string", *(f"`{n}` bigint" for n in _SESSION_COLUMNS)]
    )
    return (
        _pre_aggregate(
            events,
            [*SERIES_KEYS, "stretch"],
            start="min",
            end="max",
            n_rows="sum",
            pixels="sum",
        )
        .groupBy(*SERIES_KEYS)
        .applyInPandasWithState(
            update_sessions,
            schema,
            "sessions binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: F.timestamp_micros(name) for name in ("start", "end")})
        .withColumnsRenamed({"start": "started_at", "end": "ended_at"})
    )


def delivery_plan(tiles: DataFrame, years: DataFrame) -> DataFrame:
    """Return each expected delivery with its tile block and the expected counts per block and county."""
    block_cols = [
        _bucket_index(F.col(f"tile_{axis}"), BLOCK_SIDE).alias(f"block_{axis}")
        for axis in "xy"
    ]
    deliveries = materialize(
        expected_deliveries(tiles, years)
        .join(tiles.select("tile_id", *block_cols), "tile_id")
        .withColumn("n_in_block", F.count("*").over(Window.partitionBy(*_BLOCK_KEYS)))
        .drop("area_m2")
    )
    county_counts = deliveries.groupBy("unit_id").agg(F.count("*").alias("n_expected"))
    return materialize(
        balanced_join(deliveries, county_counts, ["unit_id"], ["tile_id"])
    )


def initial_readiness(plan: DataFrame) -> DataFrame:
    """Return the readiness of each county in a ``delivery_plan`` before any deliveries arrive."""
    defaults = {
        "n_received": F.lit(0).cast("bigint"),
        "ready_at": F.lit(None).cast("timestamp"),
    }
    return plan.select("unit_id", "n_expected").distinct().withColumns(defaults)


def readiness_updates(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit ``n_expected``, ``n_received`` and ``ready_at`` for the counties in each micro-batch.

    Delivery timestamps are stored in the state of each tile block. County-level state holds only
    counts and block completion times.
    """

    def update_block(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        delivery_times = dict(_read_state_array(state, 2).tolist())
        n_before = len(delivery_times)
        for batch in batches:
            for delivery, made_at in zip(
                batch["delivery"].tolist(), batch["made"].tolist()
            ):
                delivery_times[delivery] = min(
                    made_at, delivery_times.get(delivery, made_at)
                )
            n_in_block = batch["n_in_block"].iat[0]
            n_expected = batch["n_expected"].iat[0]
        state.update((np.array(list(delivery_times.items()), np.int64).tobytes(),))
        progress = (
            n_expected,
            len(delivery_times) - n_before,
            len(delivery_times) == n_in_block,
        )
        columns = [*_BLOCK_KEYS, "n_expected", "n_new", "is_complete", "made"]
        yield pd.DataFrame(
            [(*key, *progress, max(delivery_times.values()))], columns=columns
        )

    def get_ready_time(completions: Column) -> Column:
        """Return the time at which the last block was completed.

        Late data can only move a block's completion earlier, so use the earliest time per block.
        """

        def is_earliest(completion: Column, index: Column) -> Column:
            return ~completion["block"].eqNullSafe(
                F.get(completions, index - 1)["block"]
            )

        return F.array_max(F.filter(completions, is_earliest)["made"])

    arrivals = _pre_aggregate(
        df.withColumn("made", F.unix_micros("made_at")), DELIVERY_KEYS, made="min"
    )
    blocks = (
        arrivals.join(plan, DELIVERY_KEYS)
        .withColumn("delivery", F.xxhash64(*DELIVERY_KEYS))
        .select(*_BLOCK_KEYS, "delivery", "made", "n_in_block", "n_expected")
        .groupBy(*_BLOCK_KEYS)
        .applyInPandasWithState(
            update_block,
            "unit_id string, block_x bigint, block_y bigint, n_expected bigint, n_new bigint, "
            "is_complete boolean, made bigint",
            "times binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    completion = F.struct(F.struct("block_x", "block_y").alias("block"), "made")
    # With many counties in a task, ``collect_set`` falls back to sort-based aggregation, which fails
    # on rows coming directly from Python. Projecting a new column converts them to UnsafeRows first.
    blocks = blocks.withColumn("completion", F.when(F.col("is_complete"), completion))
    completions = F.sort_array(F.collect_set("completion"))
    n_expected = F.max("n_expected")
    n_received = F.sum("n_new")
    ready_at = F.when(
        n_received == n_expected, F.timestamp_micros(bind(completions, get_ready_time))
    )
    return blocks.groupBy("unit_id").agg(
        n_expected.alias("n_expected"),
        n_received.alias("n_received"),
        ready_at.alias("ready_at"),
    )


def review_response_updates(
    errors: DataFrame, fixes: DataFrame, days: int = RESPONSE_WINDOW_DAYS
) -> DataFrame:
    """Emit each review affected by a micro-batch, with the first fix issued within ``days`` after it.

    A stream-stream join cannot retract a match when an earlier fix arrives late. Instead, the state
    for each delivery and day holds that day's reviews and fixes, plus the first fix from later days.
    """
    event_day = _bucket_index(F.unix_micros("at"), _MICROS_PER_DAY)
    review_events = errors.select(
        *DELIVERY_KEYS, "review_id", F.col("reviewed_at").alias("at")
    )
    fix_events = fixes.select(*DELIVERY_KEYS, "fix_id", F.col("issued_at").alias("at"))
    events = review_events.withColumn("day", event_day).unionByName(
        fix_events.withColumn(
            "day", F.explode(F.sequence(event_day - days, event_day))
        ),
        True,
    )
    review, fix = (
        F.when(F.isnotnull(n), F.struct("at", n)) for n in ("review_id", "fix_id")
    )
    later_same_day_fixes = F.filter(
        "fixes", lambda candidate: candidate["at"] >= F.col("at")
    )
    wait_micros = F.unix_micros("answer.at") - F.unix_micros("at")
    within_window = wait_micros <= days * _MICROS_PER_DAY
    return (
        events.groupBy(*DELIVERY_KEYS, "day")
        .agg(
            F.collect_set(review).alias("reviews"),
            F.collect_set(F.when(F.col("day") == event_day, fix)).alias("fixes"),
            F.min(F.when(F.col("day") < event_day, fix)).alias("next_fix"),
        )
        .select("*", F.inline("reviews"))
        .withColumn(
            "answer",
            with_pushdown_barrier(
                F.coalesce(F.array_min(later_same_day_fixes), "next_fix")
            ),
        )
        .select(
            "review_id",
            "tile_id",
            "unit_id",
            F.col("at").alias("reviewed_at"),
            F.when(within_window, F.col("answer.fix_id")).alias("fix_id"),
            F.when(within_window, _bucket_index(wait_micros, 1_000_000)).alias(
                "wait_seconds"
            ),
        )
    )
