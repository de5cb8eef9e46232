"""Check that task count scales with row count while task size stays bounded (synthetic data)."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from covershift.operators import fixes
from covershift.sql import build_statement
from tests import builders
from tests.builders import (
    COUNTY,
    NEW_FIRST_PERIOD,
    OLD_FIRST_PERIOD,
    START,
    make_df,
    rat_rows,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tests.running import JOBS

TASK_ROWS = 200
UNITS = [f"unit_{number:05}" for number in range(80)]
RASTERS = [
    (unit, raster) for unit in UNITS for raster in (NEW_FIRST_PERIOD, OLD_FIRST_PERIOD)
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a job with small tasks and checks the result against its SQL."""
    monkeypatch.setattr("covershift.operators.skew.ROWS_PER_TASK", TASK_ROWS)

    def run_and_verify(name: str, **tables):
        input_dir = builders.write_tables(tmp_path / "in", **tables)
        result_df = JOBS[name](spark, input_dir, str(tmp_path))
        assert_same_rows(result_df, run_sql(build_statement(name), input_dir))
        return result_df

    return run_and_verify


def max_rows_per_file(table_dir: Path) -> int:
    return max(
        pq.read_metadata(file).num_rows for file in table_dir.glob("rows/**/*.parquet")
    )


def test_large_county_write_is_split_across_tasks(run, tmp_path):
    rows = [
        row for tile in range(600) for row in rat_rows({3: 1, 23: 2, 34: 3}, tile=tile)
    ]
    run(
        "apply_rat_fixes", rat_rows=rows, rat_fixes=[builders.fix_row(1, {3: 6}, START)]
    )
    assert max_rows_per_file(tmp_path / "attribute_rows") <= 4 * TASK_ROWS


def test_delivery_summary_counts_codes_exactly_without_count_distinct(spark, capsys):
    counts = dict.fromkeys([None, -1, 2**40, *range(0, 4000, 10)], 1)
    rows = (
        rat_rows(counts) * 2
        + rat_rows({None: None}, tile=2)
        + rat_rows({10: 1, 7: 2}, tile=3)
    )
    summary_df = fixes.delivery_summary(
        fixes.with_default_fix_columns(make_df(spark, "rat_rows", rows))
    )
    assert collect_tuples(
        summary_df, "tile_id", "unit_id", "n_rows", "n_codes", "pixels"
    ) == [
        (1, COUNTY, 806, 402, 806),
        (2, COUNTY, 1, 0, 0),
        (3, COUNTY, 2, 2, 3),
    ]
    summary_df.explain()
    assert "count(distinct" not in capsys.readouterr().out


def two_edition_rows() -> list[tuple]:
    counts = {NEW_FIRST_PERIOD: {23: 9000, 34: 500}, OLD_FIRST_PERIOD: {23: 4000}}
    return [
        row
        for unit, raster in RASTERS
        for row in rat_rows(counts[raster], raster, unit)
    ]


def test_matrix_write_is_split_across_tasks(run, tmp_path):
    run("change_matrices", rat_rows=two_edition_rows())
    assert max_rows_per_file(tmp_path / "matrices") <= 3 * TASK_ROWS


def test_edition_difference_is_split_across_tasks(run, tmp_path):
    run("edition_difference", rat_rows=two_edition_rows())
    assert max_rows_per_file(tmp_path / "differences") <= 2 * TASK_ROWS


def test_difference_sensitivity_is_split_across_tasks(run):
    sensitivity_df = run("difference_sensitivity", rat_rows=two_edition_rows())
    n_cells = 2 * len(UNITS) * len(builders.CLASSES) ** 2
    assert sensitivity_df.rdd.getNumPartitions() >= n_cells / TASK_ROWS


@pytest.mark.parametrize("n_copies", [1, 30])
def test_delivery_is_validated_in_one_task_unless_skewed(
    run, tmp_path, monkeypatch, n_copies
):
    monkeypatch.setattr("covershift.operators.accounting.CROWDED_ROWS", 100)
    counts = dict.fromkeys([None, 99, *builders.LABELS], 1)
    tiles = [*range(40), 1, *[0, 77] * n_copies]
    run(
        "validate_rat_rows",
        rat_rows=[row for tile in tiles for row in rat_rows(counts, tile=tile)],
        mapped_years=[(COUNTY, 2013, 2018, 2021)],
        map_tiles=[(tile, COUNTY, tile, 0, None) for tile in range(40)],
    )
    files = tmp_path.glob("clean_rows/rows/*/*.parquet")
    written_tiles = [
        tile
        for file in files
        for tile in pq.read_table(file)["tile_id"].unique().to_pylist()
    ]
    assert {tile for tile in written_tiles if written_tiles.count(tile) > 1} == (
        {0} if n_copies > 1 else set()
    )


def test_report_generation_is_split_across_tasks(run, tmp_path):
    content = {
        NEW_FIRST_PERIOD: builders.make_dbf({23: 9000, 34: 500}),
        OLD_FIRST_PERIOD: builders.make_dbf({23: 4000}),
    }
    files = [
        (builders.rat_path(unit, *raster), START, content[raster])
        for unit, raster in RASTERS
    ]
    run("multi_edition_review", rat_files=files)
    assert max_rows_per_file(tmp_path / "reports") <= 4 * TASK_ROWS
