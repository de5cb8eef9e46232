"""Check each job in ``tests/worked`` against its hand-calculated expected rows."""

import inspect

import pyarrow as pa
import pytest

from tests.builders import write_tables
from tests.comparison import assert_same_rows
from tests.running import JOBS, run_selected
from tests.worked import LOOKUP, areas, deliveries, findings, pixels

EXAMPLES = {
    name: example()
    for module in (areas, deliveries, findings, pixels)
    for name, example in inspect.getmembers(module, inspect.isfunction)
    if example.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_example(name: str):
        tables = {"change_lookup": LOOKUP} | EXAMPLES[name][0]
        return JOBS[name](spark, write_tables(root / name, **tables))

    return run_selected(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_worked_example(worked_results, name):
    actual = worked_results[name].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXAMPLES[name][1]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))
