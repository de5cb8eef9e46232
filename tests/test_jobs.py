"""Tests common to all jobs: query plans, empty input, the shared directory and the CLI."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from covershift import cli
from covershift.operators import matrix, totals
from covershift.plans.inputs import Inputs
from covershift.session import shared_folder
from tests.builders import rat_rows, write_tables
from tests.running import JOBS, run_selected


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    tables_dir = write_tables(tmp_path_factory.mktemp("empty"), transition_rules=[])
    return run_selected(request, lambda name: JOBS[name](spark, tables_dir))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(empty_results, name):
    assert empty_results[name].result().num_rows == 0


@pytest.mark.parametrize("operator", [matrix.change_matrices, totals.class_totals])
def test_matrices_and_totals_use_one_scan_two_shuffles_and_no_python_udfs(
    spark, small_dir, as_if_large, capsys, operator
):
    inputs = Inputs(spark, small_dir)
    partitioned_df = operator(inputs.county_tables(), inputs.legend).repartition(
        "unit_id"
    )
    plan = capture_plan(partitioned_df, capsys)
    [scan] = re.findall(r"FileScan parquet \[([^]]*pixel_count[^]]*)\]", plan)
    assert "tile_id" not in scan and "made_at" not in scan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("partial_sum(pixel_count") > plan.rindex(
        "Exchange hashpartitioning"
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortMergeJoin", plan)


def session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(session("yarn", "hdfs://cluster/shared/"))
        == "hdfs://cluster/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", None))


def test_cli_jobs_run_and_show_commands(spark, small_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    out_dir = f"{tmp_path}/out"
    save_dir = f"{tmp_path}/saved"
    path_args = ["--tables", small_dir, "--out", out_dir, "--save", save_dir]
    assert cli.main(["run", "class_totals", *path_args]) == 0
    county = spark.read.parquet(save_dir).first().unit_id
    assert (
        cli.main(
            ["show", "totals", "--out", out_dir, "--county", county, "--rows", "500"]
        )
        == 0
    )
    assert set(re.findall(r"[a-z]{4}_\d{5}", capsys.readouterr().out)) == {county}


def test_cli_passes_measures_and_editions_to_job(spark, tmp_path, capsys):
    rows = rat_rows({34: 202_343}, ("b", 2013, 2018)) + rat_rows(
        {34: 200_000}, ("a", 2013, 2018)
    )
    table_args = ["--tables", write_tables(tmp_path, rat_rows=rows)]
    options = ["--editions", "b", "a", "--min-ratio", "0.01", "--pixel-area-m2", "4"]
    save_args = ["--save", f"{tmp_path}/saved"]
    assert (
        cli.main(["run", "significant_differences", *table_args, *options, *save_args])
        == 0
    )
    assert spark.read.parquet(save_args[1]).first().new_acres == 200
    with pytest.raises(SystemExit):
        cli.main(["run", "area_accounting", *table_args, *options])
    assert "takes no editions and no measures" in capsys.readouterr().err
