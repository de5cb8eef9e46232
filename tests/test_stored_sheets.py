"""Tests for loading and comparing sheets exported by earlier runs. All run data is synthetic."""

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from covershift import cli
from covershift.plans import matrices
from covershift.plans.outputs import Outputs
from covershift.plans.stored_sheets import compare_sheet_folders, load_sheets
from covershift.sql import build_statement
from tests import builders
from tests.builders import (
    COUNTY,
    OLD_FIRST_PERIOD,
    rat_rows,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.worked import FIFTY_ACRES_IN_PIXELS, OTHER_COUNTY

SHEET = "2013-2018-2024ed"
RUNS = {
    "old": rat_rows({23: FIFTY_ACRES_IN_PIXELS})
    + rat_rows({23: 1}, unit=OTHER_COUNTY)
    + rat_rows({1: 1}, OLD_FIRST_PERIOD),
    "new": rat_rows({23: 2 * FIFTY_ACRES_IN_PIXELS})
    + rat_rows({3: 1}, unit=OTHER_COUNTY)
    + rat_rows({1: 1}, unit="a/b"),
}


@pytest.fixture(scope="module")
def axis(spark):
    return builders.legend(spark).axis


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("runs")
    for name, rows in RUNS.items():
        tables_dir = write_tables(root / f"{name}-tables", rat_rows=rows)
        matrices.matrix_sheets(spark, tables_dir, f"{root}/{name}")
    return root


def snapshot_files(folder: Path) -> dict:
    files = filter(Path.is_file, folder.rglob("*"))
    return {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}


def make_edited_copy(root: Path, target_dir: Path, edit_rows) -> str:
    """Copy the old run, apply ``edit_rows`` to one sheet's rows, and return the copy's path."""
    sheet_path = (
        shutil.copytree(root / "old" / "counties", target_dir / "copy")
        / COUNTY
        / f"{SHEET}.csv"
    )
    rows = edit_rows(list(csv.reader(sheet_path.read_text().splitlines())))
    with sheet_path.open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    return str(target_dir / "copy")


def test_compares_two_runs_using_only_exported_files(spark, root, tmp_path):
    snapshot = snapshot_files(root)
    run_dirs = [f"{root}/old/counties", f"{root}/new/counties"]
    classes_only_dir = write_tables(tmp_path / "classes")
    assert (
        cli.main(
            ["compare", *run_dirs, "--tables", classes_only_dir, "--out", str(tmp_path)]
        )
        == 0
    )
    assert snapshot_files(root) == snapshot
    table = Outputs(spark, str(tmp_path))["run_differences"]
    assert collect_tuples(
        table.read().groupBy("unit_id", "sheet", "status").count()
    ) == [
        ("a/b", SHEET, "added", 33),
        (COUNTY, "2013-2018-2022ed", "removed", 33),
        (COUNTY, SHEET, "changed", 7),
        (OTHER_COUNTY, SHEET, "changed", 7),
    ]
    cells_df = table.read().where("row_label = 'MAR' AND col_label = 'GRA'")
    assert [row[-4:] for row in collect_tuples(cells_df)] == [
        (None, 0, None, None),
        (0, None, None, None),
        (50, 100, 50, 0.5),
        (0.0002, 0, -0.0002, None),
    ]


def test_load_sheets_round_trips_exported_matrices(spark, root, tmp_path):
    snapshot = snapshot_files(root)
    tables_dir = f"{root}/old-tables"
    args = [f"{root}/old", "--tables", tables_dir, "--save", f"{tmp_path}/rows"]
    assert cli.main(["load-sheets", *args]) == 0
    expected = run_sql(build_statement("read_matrix_sheets"), tables_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), expected)
    assert snapshot_files(root) == snapshot


def test_compare_ignores_ordering_file_copies_notes_and_empty_sheets(
    spark, root, axis, tmp_path
):
    copy_dir = make_edited_copy(
        root, tmp_path, lambda rows: [r[::-1] for r in (rows[0], *rows[:0:-1])]
    )
    county_dir = Path(copy_dir, COUNTY)
    shutil.copy(
        root / "new" / "counties" / COUNTY / f"{SHEET}.csv",
        county_dir / f"{SHEET} (2).csv",
    )
    (county_dir / "notes.csv").write_text("an analyst's own")
    (county_dir / "2018-2021-2024ed.csv").touch()
    assert (
        collect_tuples(compare_sheet_folders(spark, f"{root}/old", copy_dir, axis))
        == []
    )


def test_missing_class_column_error_includes_sheet_path(spark, root, axis, tmp_path):
    copy_dir = make_edited_copy(
        root, tmp_path, lambda rows: [row[:5] + row[6:] for row in rows]
    )
    with pytest.raises(
        PySparkException, match=f"copy/{COUNTY}/{SHEET}.csv lacks the columns mar"
    ):
        load_sheets(spark, copy_dir, axis).collect()


def test_compare_rejects_duplicate_row_missing_run_and_output_inside_run(
    spark, root, axis, tmp_path
):
    copy_dir = make_edited_copy(root, tmp_path, lambda rows: rows + rows[-1:])
    with pytest.raises(
        PySparkException, match=f"row twice: {COUNTY} {SHEET} Net Change"
    ):
        compare_sheet_folders(spark, copy_dir, copy_dir, axis)
    with pytest.raises(FileNotFoundError):
        compare_sheet_folders(spark, copy_dir, f"{root}/absent", axis)
    with pytest.raises(ValueError, match="must not be stored inside"):
        compare_sheet_folders(
            spark, f"{root}/old", copy_dir, axis, f"{copy_dir}/differences"
        )
