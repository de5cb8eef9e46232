from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covershift.sources.store import Layout, StoredTable
from tests.builders import collect_tuples
from tests.failures import Stop, stop_at_commit

SCHEMA = "unit_id string, n int"


@pytest.fixture(params=Layout)
def table(request, spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), layout=request.param)


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_replace_overwrites_only_matching_keys(spark, table):
    table.replace(rows(spark, ("a", 1), ("a", 2), ("b", 1), ("c", None)))
    snapshot_df = table.read()
    table.replace(rows(spark, ("a", 3), (' "d",\n', 1)))
    table.replace(rows(spark), covering=rows(spark, ("b", 0)))
    assert collect_tuples(table.read()) == [(' "d",\n', 1), ("a", 3), ("c", None)]
    assert (collect_tuples(table.read("a")), collect_tuples(table.read("b"))) == (
        [("a", 3)],
        [],
    )
    assert len(collect_tuples(snapshot_df)) == 4


def test_read_avoids_sort_when_keys_exceed_broadcast_limit(
    spark, tmp_path, as_if_large, capsys
):
    table = StoredTable(spark, str(tmp_path)).replace(rows(spark, ("a", 1), ("b", 1)))
    with patch("covershift.operators.skew.MAX_BROADCAST_ROWS", 2):
        current_df = table.replace(rows(spark, ("a", 2), ("c", 2), ("d", 2))).read()
    current_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_tuples(current_df) == [("a", 2), ("b", 1), ("c", 2), ("d", 2)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(rows(spark, ("a", 1)))
    failing_df = rows(spark, ("a", 0)).where(F.raise_error("lost executor").isNull())
    with pytest.raises(PySparkException):
        table.replace(rows(spark, ("a", 2)), covering=failing_df)
    assert collect_tuples(table.read()) == [("a", 1)]
    assert collect_tuples(table.replace(rows(spark, ("a", 2))).read()) == [("a", 2)]


def test_batch_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), layout=Layout.FLAT)
    for batch_id in (0, 1, 1, 2):
        table.append(rows(spark, ("a", batch_id)), batch_id)
    assert table.rewrite() == 4
    table.append(rows(spark, ("a", 2)), 2)
    assert collect_tuples(table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert count_rows_on_disk(tmp_path) == 3 + 3


def count_rows_on_disk(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.glob("rows/**/*.parquet")
    )


def test_small_writes_are_incremental_and_each_bucket_is_one_file(spark, tmp_path):
    def make_counties_df(n_counties: int, value: int):
        return spark.range(n_counties, numPartitions=2).selectExpr(
            "string(id) unit_id", f"{value} n"
        )

    table = StoredTable(spark, str(tmp_path), buckets=7).replace(
        make_counties_df(70, 0)
    )
    assert len(list(tmp_path.glob("rows/run=1/*/*.parquet"))) == 7
    for n in range(1, 31):
        table.replace(make_counties_df(1, n))
    assert count_rows_on_disk(tmp_path) == 70 + 30
    assert collect_tuples(table.last_written()) == [("0", 30)]
    expected = sorted([("0", 30), *[(f"{unit}", 0) for unit in range(1, 70)]])
    assert collect_tuples(table.read()) == expected
    reopened = StoredTable(spark, str(tmp_path), buckets=2)
    assert collect_tuples(reopened.read("0")) == [("0", 30)]
    assert len(list(tmp_path.glob(f"rows/run={reopened.rewrite()}/*/*.parquet"))) == 2
    assert collect_tuples(table.read()) == expected and collect_tuples(
        table.read("0")
    ) == [("0", 30)]


def test_external_parquet_reader_can_resolve_current_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(
        rows(spark, ("a", 1), ("b", 1), ("c", 1))
    )
    with stop_at_commit(str(tmp_path)), pytest.raises(Stop):
        table.replace(rows(spark, ("c", 2)))
    table.replace(rows(spark, ("a", 3)), covering=rows(spark, ("a", 0), ("b", 0)))
    current_rows_sql = f"""
        WITH runs AS (FROM '{tmp_path}/runs/*.parquet' QUALIFY run >= max(since) OVER ()),
        keys AS (FROM '{tmp_path}/keys/*/*/*.parquet' SEMI JOIN runs USING (run))
        SELECT unit_id, n FROM '{tmp_path}/rows/*/*/*.parquet' r SEMI JOIN runs USING (run)
        ANTI JOIN keys k ON k.unit_id = r.unit_id AND k.run > r.run ORDER BY ALL"""
    assert (
        collect_tuples(table.read())
        == duckdb.sql(current_rows_sql).fetchall()
        == [("a", 3), ("c", 1)]
    )


def test_tracks_measures_of_the_run_that_wrote_each_key(spark, tmp_path):
    fine_table, coarse_table = (
        StoredTable(spark, str(tmp_path), measures={"pixel": size}) for size in (1, 4)
    )
    fine_table.replace(rows(spark, ("a", 1), ("b", 1)))
    coarse_table.replace(rows(spark, ("b", 4)))
    assert collect_tuples(coarse_table.measured_otherwise()) == [("a", '{"pixel": 1}')]
    with pytest.raises(ValueError, match="holds rows computed by"):
        fine_table.rewrite()
    coarse_table.replace(rows(spark, ("a", 4)))
    fine_table.rewrite()
    assert collect_tuples(coarse_table.measured_otherwise()) == []


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert (
        StoredTable(spark, str(tmp_path), schema=SCHEMA).read().dtypes
        == rows(spark).dtypes
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_reading_one_county_prunes_other_buckets(spark, tmp_path):
    counties_df = rows(spark, *[(f"{n}", n) for n in range(40)])
    table = StoredTable(spark, str(tmp_path)).replace(counties_df)
    county_file = Path(table.read("7").select(F.input_file_name()).first()[0])
    table.replace(counties_df)
    for file in tmp_path.rglob("county_bucket=*/*.parquet"):
        if file.parent.name != county_file.parent.name:
            file.write_bytes(b"made unreadable for the test")
    assert collect_tuples(table.read("7")) == [("7", 7)]
