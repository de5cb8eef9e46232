"""Test that the pixel area and shared-code settings propagate to the jobs that report areas."""

import pytest
from pyspark.sql import functions as F

from covershift.settings import Measures
from tests.builders import (
    COUNTY,
    LABELS,
    NEW_FIRST_PERIOD,
    NEW_SECOND_PERIOD,
    OLD_FIRST_PERIOD,
    THREE_RASTERS,
    as_dict,
    lookup_rows,
    rat_rows,
    collect_tuples,
    write_tables,
)
from tests.running import JOBS, run_selected

TWO_METRES = Measures(pixel_area_m2=4)


@pytest.fixture(scope="module")
def at_both_sizes(request, spark, awkward_dir):
    def run_job(name):
        default_df = JOBS[name](spark, awkward_dir).withColumn("coarse", F.lit(False))
        coarse_df = JOBS[name](spark, awkward_dir, measures=TWO_METRES)
        return default_df.union(coarse_df.withColumn("coarse", F.lit(True)))

    return run_selected(request, run_job)


def test_one_acre_threshold_scales_with_pixel_area(spark, tmp_path):
    rows = [
        row
        for tile, pixels in ((1, 1012), (2, 1011))
        for raster in (OLD_FIRST_PERIOD, NEW_FIRST_PERIOD)
        for row in rat_rows({23: pixels}, raster, tile=tile)
    ]
    tiles_df = JOBS["persistent_flag_tiles"](
        spark, write_tables(tmp_path, rat_rows=rows), TWO_METRES
    )
    assert collect_tuples(tiles_df, "tile_id") == [(1,)]


def test_tile_coverage_accounts_for_pixel_area(spark, tmp_path):
    counts = dict(zip(THREE_RASTERS, (247, 250, 1000), strict=True))
    tables_dir = write_tables(
        tmp_path,
        rat_rows=[
            row for raster, n in counts.items() for row in rat_rows({1: n}, raster)
        ],
        map_tiles=[(1, COUNTY, 0, 0, 1000.0)],
        mapped_years=[(COUNTY, 2013, 2018, 2021)],
    )
    problems_df = JOBS["tile_coverage"](spark, tables_dir, TWO_METRES)
    actual = as_dict(problems_df, "edition", "early_year", "late_year", "problem")
    assert actual == {OLD_FIRST_PERIOD: "short", NEW_SECOND_PERIOD: "excess"}


@pytest.mark.parametrize(("shared_codes", "acres"), [("mean", 200), ("sum", 400)])
def test_streamed_cells_average_or_sum_shared_codes(
    spark, tmp_path, shared_codes, acres
):
    tables_dir = write_tables(
        tmp_path,
        rat_rows=rat_rows({34: 400_000, 99: 4686}),
        change_lookup=lookup_rows(LABELS | {99: LABELS[34]}),
    )
    cells_df = JOBS["stream_change_cells"](
        spark, tables_dir, measures=Measures(4, shared_codes)
    )
    assert collect_tuples(cells_df, "from_class", "to_class", "acres") == [
        ("GRA", "ROA", acres)
    ]
