"""Tests for the streaming monitors with late or out-of-order data and mid-batch failures."""

import os
import shutil
from collections import Counter
from contextlib import ExitStack
from functools import partial
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from covershift.settings import Measures
from covershift.sources.store import StoredTable
from covershift.sql import build_statement
from covershift.streaming import monitors
from covershift.streaming.feeds import (
    replay_table,
    watch_input_folders,
    watch_table,
    run_available_now,
)
from tests import builders
from tests.builders import (
    COUNTY,
    NEW_FIRST_PERIOD,
    THREE_RASTERS,
    fix_row,
    make_df,
    hours_after_start,
    rat_rows,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tests.failures import stop_at_commit
from tests.running import JOBS, configured, run_selected

# Each key names a job's output table and whether to fail before or after the commit.
FAILURE_POINTS = {
    "change_cells/before": "stream_change_cells",
    "invalid_alerts/after": "stream_invalid_alerts",
    "daily_deliveries/after": "stream_daily_deliveries",
    "county_readiness/before": "stream_county_readiness",
    "county_readiness/after": "stream_county_readiness",
    "delivery_sessions/before": "stream_delivery_sessions",
    "delivery_sessions/after": "stream_delivery_sessions",
    "corrected_rows/after": "stream_rat_fixes",
    "fix_turnaround/before": "stream_fix_turnaround",
    "fix_turnaround/after": "stream_fix_turnaround",
    "checked_files/before": "stream_rat_files",
}


class LandingFolder:
    """A streaming source folder to which tests write one table's rows as Parquet files."""

    def __init__(self, spark, root, table, **options):
        self._folder = root / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = watch_table(spark, table, str(self._folder), **options)

    def drop(self, rows):
        file = self._folder / f"{(file_index := next(self._numbers))}.parquet"
        pq.write_table(builders.make_arrow_table(self._table, rows), file)
        os.utime(file, (0, 10**9 + file_index))


@pytest.fixture
def rows(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path, "rat_rows")


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Fail each ``FAILURE_POINTS`` job at its second commit, restart it, and return the results."""
    root = tmp_path_factory.mktemp("interrupted")

    def fail_and_restart(name: str):
        job = JOBS[FAILURE_POINTS[name]]
        with pytest.raises(StreamingQueryException, match="failures.Stop"):
            job(spark, awkward_dir, f"{root}/{name}")
        return job(spark, awkward_dir, f"{root}/{name}")

    with ExitStack() as stack:
        for name in FAILURE_POINTS:
            table, timing = name.split("/")
            stack.enter_context(
                stop_at_commit(f"{name}/{table}", skip=1, after=timing == "after")
            )
        return run_selected(request, fail_and_restart)


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    interrupted, awkward_dir, name
):
    expected = run_sql(build_statement(FAILURE_POINTS[name]), awkward_dir)
    assert_same_rows(interrupted[name].result(), expected)


def test_multi_file_table_is_replayed_without_copying(spark, awkward_dir, tmp_path):
    rows_df = spark.read.parquet(f"{awkward_dir}/rat_rows.parquet")
    rows_df.repartition(8).write.parquet(f"{tmp_path}/in/rat_rows.parquet")
    expected = run_sql(build_statement("stream_delivery_sessions"), awkward_dir)
    for _ in range(2):
        sessions_df = JOBS["stream_delivery_sessions"](
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        assert_same_rows(sessions_df, expected)
    rows_written = Counter()
    for file in (tmp_path / "out" / "_replay").rglob("*.parquet"):
        rows_written[file.parent.name] += pq.read_metadata(file).num_rows
    assert +rows_written == {"seen": 8}
    assert StoredTable(spark, f"{tmp_path}/out/delivery_sessions").last_batch() == 2


@pytest.fixture(scope="module")
def regrown(request, spark, awkward_dir, tmp_path_factory):
    """Return each streaming job's result after runs on two, four and all eight files per table."""
    root = tmp_path_factory.mktemp("regrown")

    def run_incrementally(name: str):
        input_dir = root / name
        streamed_tables = ("rat_rows", "rat_fixes", "flag_reviews", "rat_files")
        shutil.copytree(
            awkward_dir,
            input_dir,
            ignore=lambda *_: [f"{t}.parquet" for t in streamed_tables],
        )
        for parts in (range(2), range(2, 4), range(4, 8)):
            for table, part in product(streamed_tables, parts):
                full_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
                file = input_dir / f"{table}.parquet" / f"{part}.parquet"
                file.parent.mkdir(exist_ok=True)
                pq.write_table(full_table[part::8], file)
                # Give later files older modification times to simulate copies from an archive.
                os.utime(file, (0, 10**9 - part * 10**7))
            result_df = JOBS[name](spark, str(input_dir), f"{input_dir}-out")
        return result_df

    return run_selected(request, run_incrementally)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restarted_stream_ingests_new_files(regrown, awkward_dir, name):
    assert_same_rows(
        regrown[name].result(), run_sql(build_statement(name), awkward_dir)
    )


def test_replay_rejects_file_rewritten_with_more_rows(spark, tmp_path):
    def write_and_replay(n_rows: int):
        tables_dir = builders.write_tables(
            tmp_path / "in", rat_rows=rat_rows({1: 1}) * n_rows
        )
        return replay_table(
            spark, "rat_rows", f"{tables_dir}/rat_rows.parquet", f"{tmp_path}/out"
        )

    write_and_replay(2)
    with pytest.raises(ValueError, match="rewritten after it was replayed"):
        write_and_replay(3)


@pytest.mark.parametrize("n_rows", [0, 5])
def test_replay_rejects_rewritten_small_file(spark, rows, tmp_path, n_rows):
    for size in (n_rows, 5, 5, 5):
        rows.drop(rat_rows({1: 1}) * size)
    replay = partial(
        replay_table, spark, "rat_rows", f"{tmp_path}/rat_rows", f"{tmp_path}/out"
    )
    replay()
    replacement_rows = builders.make_arrow_table("rat_rows", rat_rows({1: 2}) * 5)
    pq.write_table(replacement_rows, tmp_path / "rat_rows" / "0.parquet")
    with pytest.raises(ValueError, match="0.parquet was rewritten"):
        replay()


def test_replay_splits_single_file_into_bounded_batches(spark, awkward_dir, tmp_path):
    table_path = f"{awkward_dir}/rat_rows.parquet"
    batch_sizes = []
    stream = replay_table(
        spark, "rat_rows", table_path, str(tmp_path), batch_bytes=1000
    )
    writer = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert (
        sum(batch_sizes) == pq.read_metadata(table_path).num_rows > 5 * max(batch_sizes)
    )


@pytest.fixture(scope="module")
def long_histories(request, spark, tmp_path_factory):
    """Return each monitor's metrics for twenty micro-batches that update the same nine counties.

    The stored rows are corrupted halfway through, so any attempt to reread them fails.
    """
    units = [f"unit_1000{i}" for i in range(9)]
    tile_assignments = [
        (9 * n + i, n, unit) for n in range(20) for i, unit in enumerate(units)
    ]
    tiles_df = make_df(
        spark,
        "map_tiles",
        [(t, unit, 20 * n, 0, None) for t, n, unit in tile_assignments],
    )
    years_df = make_df(
        spark, "mapped_years", [(unit, 2013, 2018, 2021) for unit in units]
    )
    row_factories = {
        "rat_rows": lambda tile, unit, ts: rat_rows(
            {1: 1}, NEW_FIRST_PERIOD, unit, tile, ts
        )[0],
        "flag_reviews": lambda tile, unit, ts: (
            tile,
            1,
            unit,
            *NEW_FIRST_PERIOD,
            23,
            ts,
            "error",
            "",
        ),
        "rat_fixes": lambda tile, unit, ts: fix_row(tile, {}, ts, unit=unit),
    }

    def collect_batch_metrics(name: str):
        root, metrics = tmp_path_factory.mktemp(name), []
        landing_folders = {
            table: LandingFolder(spark, root, table, batch_bytes=1)
            for table in row_factories
        }
        row_stream, *review_and_fix_streams = (
            folder.stream for folder in landing_folders.values()
        )
        inputs = {
            "county_readiness": [row_stream, tiles_df, years_df],
            "fix_turnaround": review_and_fix_streams,
        }
        monitor = getattr(monitors, name)(*inputs.get(name, [row_stream]), str(root))
        for batch_ids in (range(10), range(10, 20)):
            for batch_id, (table, make_row) in product(
                batch_ids, row_factories.items()
            ):
                deliveries = [
                    (t, unit, hours_after_start(999 * n))
                    for t, n, unit in tile_assignments
                    if n == batch_id
                ]
                landing_folders[table].drop(
                    [make_row(*delivery) for delivery in deliveries]
                )
            query = monitor.writer.trigger(availableNow=True).start()
            query.awaitTermination()
            for progress in query.recentProgress:
                metrics.append(
                    (
                        progress.numInputRows,
                        [s.numRowsUpdated for s in progress.stateOperators],
                    )
                )
            assert monitor.table.last_written().count() == len(units)
            for file in (root / name / "rows").rglob("*.parquet"):
                file.write_bytes(b"made unreadable for the test")
        return spark.createDataFrame(metrics, "n_read int, n_updated array<int>")

    return run_selected(request, collect_batch_metrics)


@pytest.mark.parametrize(
    "name", ["delivery_sessions", "county_readiness", "fix_turnaround"]
)
def test_per_batch_work_does_not_grow_with_history(long_histories, name):
    metrics = long_histories[name].result().to_pylist()
    assert metrics == metrics[:1] * 20 and metrics[0]["n_read"] in (9, 18)


def test_restart_rejects_incompatible_measures(spark, rows, tmp_path):
    make_monitor = partial(
        monitors.change_cells, rows.stream, builders.legend(spark), str(tmp_path)
    )
    rows.drop(rat_rows({23: 1}))
    make_monitor().catch_up()
    make_monitor(Measures(min_share=0.5))
    with pytest.raises(ValueError, match="was computed by"):
        make_monitor(Measures(pixel_area_m2=4))


def test_county_ready_time_is_latest_across_blocks(spark, rows, tmp_path):
    tiles_df = make_df(
        spark, "map_tiles", [(n, COUNTY, 20 * n - 20, 0, None) for n in range(3)]
    )
    years_df = make_df(spark, "mapped_years", [(COUNTY, 2013, 2018, 2021)])
    monitor = monitors.county_readiness(rows.stream, tiles_df, years_df, str(tmp_path))
    steps = [
        ({0: 1, 1: 9, 7: 0}, 6, None),
        ({2: 5, 0: 20}, 9, hours_after_start(9)),
        ({1: 2}, 9, hours_after_start(5)),
    ]
    for hours_by_tile, n_received, ready_at in steps:
        deliveries = product(hours_by_tile.items(), THREE_RASTERS)
        rows.drop(
            [
                rat_rows({1: 1}, r, COUNTY, tile, hours_after_start(hours))[0]
                for (tile, hours), r in deliveries
            ]
        )
        assert collect_tuples(monitor.catch_up()) == [(COUNTY, 9, n_received, ready_at)]


def test_single_task_tracks_readiness_for_hundreds_of_counties(spark, rows, tmp_path):
    units = dict(enumerate(f"unit_{i:05}" for i in range(600)))
    tiles_df = make_df(
        spark, "map_tiles", [(tile, unit, 0, 0, None) for tile, unit in units.items()]
    )
    years_df = make_df(
        spark, "mapped_years", [(unit, 2013, 2018, 2021) for unit in units.values()]
    )
    monitor = monitors.county_readiness(rows.stream, tiles_df, years_df, str(tmp_path))
    deliveries = product(units.items(), THREE_RASTERS)
    rows.drop(
        [
            rat_rows({1: 1}, r, unit, tile, hours_after_start(tile))[0]
            for (tile, unit), r in deliveries
        ]
    )
    assert collect_tuples(monitor.catch_up()) == [
        (unit, 3, 3, hours_after_start(tile)) for tile, unit in units.items()
    ]


def test_cell_averages_over_any_number_of_codes(spark, rows, tmp_path):
    legend = builders.legend(spark, dict.fromkeys(range(150), "Road to Water"))
    monitor = monitors.change_cells(rows.stream, legend, str(tmp_path))
    for codes, acres in (([0, 63, 64, 128], 50), ([0, 149], 60)):
        rows.drop(rat_rows(dict.fromkeys(codes, 202_343)))
        assert collect_tuples(monitor.catch_up(), "acres") == [(acres,)]


def test_cell_flag_is_cleared_when_mean_rounds_to_zero(spark, rows, tmp_path):
    legend = builders.legend(spark, dict.fromkeys(range(6), "Marsh to Grass"))
    monitor = monitors.change_cells(rows.stream, legend, str(tmp_path))
    assert collect_tuples(monitor.catch_up()) == []
    rows.drop(rat_rows({0: 1}))
    assert collect_tuples(monitor.catch_up(), "acres", "severity") == [
        (0.0002, "invalid")
    ]
    rows.drop(rat_rows(dict.fromkeys(range(6), 0)))
    assert collect_tuples(monitor.catch_up(), "acres", "severity") == [(0, None)]


def test_deduplicates_alerts_for_redelivered_tile(spark, rows, tmp_path):
    monitor = monitors.invalid_alerts(
        rows.stream, builders.legend(spark), str(tmp_path)
    )
    delivery = rat_rows({23: 5, 32: 0, 43: 9})
    rows.drop(delivery * 2)
    assert collect_tuples(monitor.catch_up(), "code", "made_at") == [
        (23, hours_after_start(0))
    ]
    rows.drop(delivery + rat_rows({23: 5}, made_at=hours_after_start(-9000)))
    assert collect_tuples(monitor.catch_up(), "code", "made_at") == [
        (23, hours_after_start(-9000)),
        (23, hours_after_start(0)),
    ]


def test_late_row_merges_two_sessions(rows, tmp_path):
    monitor = monitors.delivery_sessions(rows.stream, str(tmp_path))
    rows.drop(
        [
            row
            for hours in (0, 12, 18.001)
            for row in rat_rows({1: 10}, made_at=hours_after_start(hours))
        ]
    )
    assert len(collect_tuples(monitor.catch_up())) == 3
    rows.drop(rat_rows({None: None}, made_at=hours_after_start(6)))
    assert collect_tuples(
        monitor.catch_up(), "started_at", "ended_at", "n_rows", "pixels"
    ) == [
        (hours_after_start(0), hours_after_start(12), 3, 20),
        (hours_after_start(18.001), hours_after_start(18.001), 1, 10),
    ]


def test_county_is_ready_at_last_delivery_and_late_row_backdates_ready_time(
    spark, rows, tmp_path
):
    tiles_df = make_df(spark, "map_tiles", [(1, COUNTY, 0, 0, None)])
    years_df = make_df(spark, "mapped_years", [(COUNTY, 2013, 2018, 2021)])
    monitor = monitors.county_readiness(rows.stream, tiles_df, years_df, str(tmp_path))
    assert collect_tuples(monitor.catch_up()) == [(COUNTY, 3, 0, None)]
    rows.drop(
        [
            rat_rows({1: 1}, r, made_at=hours_after_start(n))[0]
            for n, r in enumerate(THREE_RASTERS)
        ]
    )
    assert collect_tuples(monitor.catch_up()) == [(COUNTY, 3, 3, hours_after_start(2))]
    rows.drop(rat_rows({1: 1}, THREE_RASTERS[2], made_at=hours_after_start(-500)))
    assert collect_tuples(monitor.catch_up()) == [(COUNTY, 3, 3, hours_after_start(1))]


def test_stale_fix_does_not_restore_deleted_rows(spark, tmp_path):
    fixes = LandingFolder(spark, tmp_path, "rat_fixes")
    monitor = monitors.corrected_rows(fixes.stream, str(tmp_path))
    for fix, n_rows in [
        (fix_row(1, {1: 1}, hours_after_start(0)), 1),
        (fix_row(3, {}, hours_after_start(9)), 0),
    ]:
        fixes.drop([fix])
        assert len(collect_tuples(monitor.catch_up())) == n_rows
    fixes.drop([fix_row(2, {1: 1}, hours_after_start(9))])
    assert collect_tuples(monitor.catch_up()) == []


def test_turnaround_uses_earliest_matching_fix_even_if_it_arrives_late(spark, tmp_path):
    reviews, fixes = (
        LandingFolder(spark, tmp_path, table) for table in ("flag_reviews", "rat_fixes")
    )
    monitor = monitors.fix_turnaround(reviews.stream, fixes.stream, str(tmp_path))
    reviews.drop(
        [(1, 1, COUNTY, *NEW_FIRST_PERIOD, 23, hours_after_start(0), " Error", None)]
    )
    steps = [
        (
            [
                fix_row(1, {}, hours_after_start(-0.001)),
                fix_row(2, {}, hours_after_start(720.001)),
            ],
            (None, None),
        ),
        ([fix_row(3, {}, hours_after_start(720))], (3, 720 * 3600)),
        (
            [
                fix_row(5, {}, hours_after_start(0)),
                fix_row(4, {}, hours_after_start(0)),
            ],
            (4, 0),
        ),
    ]
    for batch, expected in steps:
        fixes.drop(batch)
        assert collect_tuples(monitor.catch_up(), "fix_id", "wait_seconds") == [
            expected
        ]


def test_daily_deliveries_use_utc_regardless_of_session_time_zone(
    spark, rows, tmp_path
):
    rows.drop(rat_rows({23: 1}, made_at=hours_after_start(1)))
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        monitor = monitors.daily_deliveries(
            rows.stream, builders.legend(spark), str(tmp_path)
        )
        daily_df = monitor.catch_up()
    assert collect_tuples(daily_df, "made_on", "suspicious_share") == [
        (hours_after_start(1).date(), 1)
    ]


def test_validates_files_as_they_arrive_in_input_folders(spark, tmp_path):
    root = tmp_path / "input folders"
    root.mkdir()
    stream = watch_input_folders(spark, str(root))
    monitor = monitors.checked_files(stream, builders.legend(spark), str(tmp_path))
    valid_path, corrupt_path = (
        builders.rat_path(COUNTY, *raster) for raster in THREE_RASTERS[:2]
    )
    for path, content in (
        (corrupt_path, b"made up, and no table"),
        (valid_path, builders.make_dbf({23: 1, 3: 9})),
    ):
        (root / path).parent.mkdir(parents=True)
        (root / path).write_bytes(content)
        checked_df = monitor.catch_up()
    assert collect_tuples(checked_df, "file_path", "n_records", "n_invalid") == [
        (valid_path, 2, 1)
    ]
    assert collect_tuples(
        StoredTable(spark, f"{tmp_path}/unreadable_files").read()
    ) == [(corrupt_path, "not_dbf")]
