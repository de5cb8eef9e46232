"""Check that each job with an SQL statement matches DuckDB's result for that statement."""

from unittest.mock import patch

import pytest

from covershift.sql import build_job_statements
from tests.comparison import assert_same_rows, run_sql
from tests.running import JOBS, large_data_paths, run_selected

STATEMENTS = build_job_statements()
# The matrix_sheets statement hardcodes the class columns of the sample data.
ANY_CLASS_LIST = sorted(set(STATEMENTS) - {"matrix_sheets"})
WITH_FALLBACKS = [
    "county_review_queue",
    "fix_history",
    "pixel_trajectories",
    "refresh_fixed_counties",
    "reversed_transitions",
    "stream_fix_turnaround",
    "tile_coverage",
    "transition_outliers",
    "validate_rat_rows",
]


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    return run_selected(request, lambda name: JOBS[name](spark, small_dir))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected(request, lambda name: JOBS[name](spark, awkward_dir))


@pytest.fixture(scope="module")
def fallback_results(request, spark, awkward_dir):
    with large_data_paths(spark), patch("covershift.plans.inputs.MAX_LEGEND_BYTES", 0):
        return run_selected(request, lambda name: JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_data(sample_results, small_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(STATEMENTS[name], small_dir)
    )


@pytest.mark.parametrize("name", ANY_CLASS_LIST)
def test_job_matches_sql_on_edge_case_data(awkward_results, awkward_dir, name):
    assert_same_rows(
        awkward_results[name].result(), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", WITH_FALLBACKS)
def test_job_matches_sql_with_broadcast_disabled(fallback_results, awkward_dir, name):
    assert_same_rows(
        fallback_results[name].result(), run_sql(STATEMENTS[name], awkward_dir)
    )
