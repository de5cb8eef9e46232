"""Helpers for comparing a job's output with its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covershift.schemas import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = str(path / "*.parquet") if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(table)
        return conn.sql(query).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_name(column: pa.ChunkedArray) -> str:
    return "timestamp" if pa.types.is_timestamp(column.type) else str(column.type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert _type_name(actual_col) == _type_name(
            expected_col
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name} differs"
