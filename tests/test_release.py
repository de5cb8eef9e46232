"""Test which counties a release publishes or withholds. All counties and verdicts are synthetic."""

import pytest

from covershift.plans.corrections import release_counties
from covershift.plans.outputs import Outputs
from covershift.sql import build_statement
from tests.builders import (
    NEW_FIRST_PERIOD,
    NEW_SECOND_PERIOD,
    fix_row,
    hours_after_start,
    rat_rows,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.failures import Stop, stop_at_commit
from tests.worked import LOOKUP, make_tile_rows

# Maps each county to its first raster's pixel counts, its verdicts as (code, hour, text), and its
# expected status with the counts of coverage gaps and of invalid, error, real and open flags.
# Codes 43 and 143 have severity "unlikely"; code 23 has severity "invalid".
CASES = {
    "clean": ([(3, 50_000), (3, 50_000)], [], ("released", 0, 0, 0, 0, 0)),
    "slight": ({3: 99_999, 43: 1}, [(43, 0, "error")], ("released", 0, 0, 0, 0, 0)),
    "real": (
        {43: 100_000},
        [(43, 0, "error"), (43, 0, " Real ")],
        ("released", 0, 0, 0, 1, 0),
    ),
    "mended": ({23: 100_000}, [(43, 5, "real")], ("released", 0, 0, 0, 1, 0)),
    "refixed": ({43: 100_000}, [(43, 4, "real")], ("inspect", 0, 0, 0, 0, 1)),
    "unsure": (
        {43: 100_000},
        [(43, 1, None), (43, 0, "real")],
        ("inspect", 0, 0, 0, 0, 1),
    ),
    "error": (
        {43: 100_000},
        [(43, 1, "real"), (143, 0, "ERROR")],
        ("fix", 0, 0, 1, 0, 0),
    ),
    "invalid": ({23: 1, 43: 99_999}, [(23, 0, "real")], ("fix", 0, 1, 0, 0, 1)),
    "short": ({23: 98_000}, [], ("incomplete", 1, 1, 0, 0, 0)),
    "missing": ({}, [], ("incomplete", 1, 0, 0, 0, 0)),
}
FIXES = [
    fix_row(n, {43: 100_000}, hours_after_start(5), unit=unit)
    for n, unit in enumerate(["mended", "refixed"])
]


def tables(tables_dir, fixes: list[tuple]) -> str:
    verdicts = [(unit, *verdict) for unit, case in CASES.items() for verdict in case[1]]
    tile_ids = {unit: tile_id for tile_id, unit in enumerate(CASES)}
    rows = [
        make_tile_rows(case[0], {23: 9}, {3: 100_000}, u, tile_ids[u])
        for u, case in CASES.items()
    ]
    return write_tables(
        tables_dir,
        change_lookup=LOOKUP,
        rat_rows=sum(rows, []),
        rat_fixes=[(row[0], tile_ids[row[2]], *row[2:]) for row in fixes],
        map_tiles=[
            (tile_id, unit, 0, 0, 100_000.0) for unit, tile_id in tile_ids.items()
        ],
        mapped_years=[(unit, 2013, 2018, 2021) for unit in [*CASES, "unmapped"]],
        flag_reviews=[
            (
                n,
                tile_ids[unit],
                unit,
                *NEW_FIRST_PERIOD,
                code,
                hours_after_start(hour),
                text,
                None,
            )
            for n, (unit, code, hour, text) in enumerate(verdicts)
        ],
    )


def test_publishes_only_passing_counties_and_withdraws_those_that_later_fail(
    spark, tmp_path
):
    outputs = Outputs(spark, f"{tmp_path}/out")
    first_dir = tables(tmp_path / "first", FIXES)
    status_df = release_counties(spark, first_dir, outputs.folder)
    published_counts = {"clean": 3, "slight": 3, "real": 2, "mended": 2}
    expected = [
        (unit, *case[2], published_counts.get(unit, 0)) for unit, case in CASES.items()
    ]
    assert collect_tuples(status_df) == sorted(
        [*expected, ("unmapped", "incomplete", 0, 0, 0, 0, 0, 0)]
    )
    assert_same_rows(status_df, run_sql(build_statement("release_counties"), first_dir))
    assert collect_tuples(outputs["published_rows"].read("mended")) == [
        *rat_rows({43: 100_000}, NEW_FIRST_PERIOD, "mended", 3, hours_after_start(5)),
        *rat_rows({3: 100_000}, NEW_SECOND_PERIOD, "mended", 3),
    ]
    assert collect_tuples(
        outputs["release_holds"].read(), "unit_id", "finding", "tile_id"
    ) == [
        ("error", "error", None),
        ("invalid", "invalid", None),
        ("invalid", "open", None),
        ("missing", "missing", 9),
        ("refixed", "open", None),
        ("short", "invalid", None),
        ("short", "short", 8),
        ("unsure", "open", None),
    ]

    second_dir = tables(
        tmp_path / "second",
        [*FIXES, fix_row(9, {23: 100_000}, hours_after_start(9), unit="clean")],
    )
    with stop_at_commit("published_rows"), pytest.raises(Stop):
        release_counties(spark, second_dir, outputs.folder)
    assert outputs["published_rows"].read().count() == 10
    release_counties(spark, second_dir, outputs.folder)
    published_df = outputs["published_rows"].read().groupBy("unit_id").count()
    assert collect_tuples(published_df) == [("mended", 2), ("real", 2), ("slight", 3)]
