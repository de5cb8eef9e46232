"""Parquet result tables, partitioned by run, where later runs replace rows by key.

Overwriting partitions in place is unsuitable: an interrupted write loses rows, a county whose flags
were all fixed keeps its stale flags, and updating one county rewrites its whole partition. Each
result is therefore stored as three append-only Parquet tables::

    <table>/rows/run=2/county_bucket=7/   the rows written by each run
    <table>/keys/run=2/county_bucket=7/   the keys whose earlier rows the run replaces
    <table>/runs/                         one row per committed run, with its measures

Joining the three gives the current snapshot: the rows from each key's latest committed run. Spark
handles partition discovery and pruning, and any other Parquet reader can do the same.
"""

import json
import math
from collections.abc import Mapping, Sequence
from enum import Enum, auto
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from covershift.operators import skew
from covershift.sources.filesystem import SharedPath

BUCKETS_SETTING = "spark.covershift.countyBuckets"
DEFAULT_BUCKETS = 8

_RUN, _BUCKET = "run", "county_bucket"
# ``since`` is the run number of the latest full overwrite. Earlier runs are ignored.
_RUNS_SCHEMA = {
    _RUN: "int",
    "since": "int",
    "buckets": "int",
    "last_batch": "bigint",
    "measures": "string",
    "columns": "string",
}


class Layout(Enum):
    """Partitioning strategy for a run's output files."""

    #: Hash-bucketed by county and sorted. Large buckets are split across tasks by county.
    BY_COUNTY = auto()
    #: Like ``BY_COUNTY``, but also splits counties across tasks, for unbounded rows per county.
    BY_COUNTY_SPLIT = auto()
    #: Written as is, without bucketing.
    FLAT = auto()


def _bucket_id(buckets: int) -> Column:
    return F.pmod(F.hash("unit_id"), F.lit(buckets))


class StoredTable:
    """A single-writer table that supports upserts by ``key``.

    Unless the layout is flat, files are sorted by ``key`` and then ``order``, and each full
    overwrite sets the number of ``buckets`` (by default the session's ``BUCKETS_SETTING``). A table
    with a ``schema`` can be read before its first write. Each run records ``measures``, the
    settings used to compute its results.

    Writes use the estimated row count, ``n_rows``, to choose the number of tasks. Without an
    estimate, Spark splits large buckets based on their compressed size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("unit_id",),
        order: Sequence[str] = (),
        layout: Layout = Layout.BY_COUNTY,
        schema: str | None = None,
        buckets: int | None = None,
        measures: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._key = list(key)
        self._order = list(dict.fromkeys([*key, *order]))
        self._layout = layout
        self._schema = schema
        self._buckets = buckets
        self._measures = json.dumps(measures or {}, sort_keys=True)

    def runs(self) -> DataFrame:
        """Return the metadata of all committed runs."""
        schema = ", ".join(map(" ".join, _RUNS_SCHEMA.items()))
        if not self._has("runs"):
            return self._nothing(schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/runs")

    def exists(self) -> bool:
        """Return whether any run has been committed."""
        return self._latest() is not None

    def last_batch(self) -> int:
        """Return the ID of the last committed streaming batch, or -1 if there is none."""
        latest_run = self._latest()
        return latest_run.last_batch if latest_run else -1

    def read(self, unit_id: str | None = None) -> DataFrame:
        """Read the current snapshot, or one county's rows by scanning only its bucket.

        The returned DataFrame is unaffected by later writes.
        """
        if unit_id is None:
            return self._current().drop(_RUN)
        county = self.spark.range(1, numPartitions=1).select(
            F.lit(unit_id).alias("unit_id")
        )
        return self.read_buckets_of(county).where(F.col("unit_id") == unit_id)

    def read_buckets_of(self, counties: DataFrame) -> DataFrame:
        """Read the current rows of the buckets containing ``counties``, pruning all others."""
        return self._current(counties).drop(_RUN)

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest run without scanning other runs."""
        latest_run = self._latest(required=True)
        return self._scan("rows", latest_run.columns, latest_run.run).drop(
            _RUN, _BUCKET
        )

    def measured_otherwise(self) -> DataFrame:
        """Return the keys and ``measures`` of current rows computed with different measures."""
        mismatched_runs = (
            self.runs()
            .where(F.col("measures") != self._measures)
            .select(_RUN, "measures")
        )
        rows = self._current().join(skew.broadcast_if_small(mismatched_runs), _RUN)
        return rows.select(*self._key, "measures").distinct()

    def require_same_measures(self) -> Self:
        """Raise if the latest run used different measures, to keep derived results consistent."""
        if (latest_run := self._latest()) and latest_run.measures != self._measures:
            raise ValueError(
                f"{self.path} was computed by {latest_run.measures}, not {self._measures}"
            )
        return self

    def dealt(self, source: DataFrame, n_rows: int) -> DataFrame:
        """Repartition ``source`` by county to match a ``replace`` of ``n_rows`` rows.

        Rows derived from it within each county can then be written without another shuffle.
        """
        latest_run = self._latest()
        buckets = (
            latest_run.buckets
            if latest_run and latest_run.buckets
            else self._new_buckets()
        )
        return source.repartition(self._n_tasks(buckets, n_rows), "unit_id")

    def overwrite(self, rows: DataFrame, n_rows: int | None = None) -> Self:
        """Overwrite the entire table with ``rows``."""
        return self._finish(
            self._write_run(rows, self._latest(), is_whole=True, n_rows=n_rows)
        )

    def replace(
        self,
        rows: DataFrame,
        covering: DataFrame | None = None,
        batch_id: int | None = None,
        n_rows: int | None = None,
    ) -> Self:
        """Upsert ``rows``, replacing all stored rows with the same keys.

        Pass all recomputed keys as ``covering`` if some of them may no longer have any rows.
        A streaming ``batch_id`` that is already committed is skipped.
        """
        latest_run = self._latest()
        if _is_batch_committed(latest_run, batch_id):
            return self
        run = self._write_run(rows, latest_run, batch_id, n_rows=n_rows)
        if latest_run:
            replaced_keys = (
                self._scan("rows", run.columns, run.run)
                if covering is None
                else covering
            )
            self._write(replaced_keys.select(*self._key).distinct(), "keys", run)
        return self._finish(run)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> Self:
        """Append ``rows``, unless the streaming ``batch_id`` is already committed."""
        latest_run = self._latest()
        if _is_batch_committed(latest_run, batch_id):
            return self
        return self._finish(self._write_run(rows, latest_run, batch_id))

    def rewrite(self) -> int:
        """Compact the current rows into one run, superseding all others, and return its number."""
        rows = self._current()
        active_measures = (
            self.runs()
            .join(rows.select(_RUN).distinct(), _RUN)
            .select("measures")
            .distinct()
        )
        measures = [
            row.measures
            for row in active_measures.take(2) or [self._latest(required=True)]
        ]
        if len(measures) > 1:
            raise ValueError(
                f"{self.path} holds rows computed by {' and by '.join(measures)}"
            )
        run = self._write_run(rows.drop(_RUN), self._latest(), is_whole=True)
        self._finish(Row(**run.asDict() | {"measures": measures[0]}))
        return run.run

    def _has(self, folder: str) -> bool:
        return SharedPath(self.spark, f"{self.path}/{folder}").exists()

    def _nothing(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _latest(self, required: bool = False) -> Row | None:
        latest_run = (
            self.runs().orderBy(F.desc(_RUN)).first() if self._has("runs") else None
        )
        if required and not latest_run:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return latest_run

    def _scan(
        self, dataset: str, schema_ddl: str, run_id: int | None = None
    ) -> DataFrame:
        base_path = f"{self.path}/{dataset}"
        reader = self.spark.read.schema(f"{schema_ddl}, {_RUN} int, {_BUCKET} int")
        return reader.option("basePath", base_path).parquet(
            f"{base_path}/{_RUN}={run_id}" if run_id else base_path
        )

    def _current(self, counties: DataFrame | None = None) -> DataFrame:
        """Return the current rows for each key, including their run number."""
        if not (latest_run := self._latest(required=not self._schema)):
            return self._nothing(f"{self._schema}, {_RUN} int")
        partition_filter = F.col(_RUN).between(latest_run.since, latest_run.run)
        if counties is not None and latest_run.buckets:
            buckets = (
                counties.select(_bucket_id(latest_run.buckets)).distinct().collect()
            )
            partition_filter &= F.col(_BUCKET).isin([bucket for (bucket,) in buckets])
        if latest_run.since == latest_run.run:
            return (
                self._scan("rows", latest_run.columns, latest_run.run)
                .where(partition_filter)
                .drop(_BUCKET)
            )
        runs = self.runs().select(_RUN)
        runs = F.broadcast(runs) if latest_run.run <= skew.MAX_BROADCAST_ROWS else runs

        def read_committed(dataset: str) -> DataFrame:
            df = (
                self._scan(dataset, latest_run.columns)
                .where(partition_filter)
                .drop(_BUCKET)
            )
            return df.join(runs, _RUN, "left_semi")

        rows = read_committed("rows")
        if not self._has("keys"):
            return rows
        latest_run_by_key = (
            read_committed("keys").groupBy(*self._key).agg(F.max(_RUN).alias("_newest"))
        )
        if self._layout is Layout.BY_COUNTY_SPLIT and self._key == ["unit_id"]:
            joined = skew.balanced_join(
                rows, latest_run_by_key, self._key, rows.columns, "left"
            )
        elif self._layout is not Layout.FLAT:
            joined = rows.join(
                skew.hint_hash_join(latest_run_by_key), self._key, "left"
            )
        else:
            joined = rows.join(latest_run_by_key, self._key, "left")
        return joined.where(F.col(_RUN) >= F.coalesce("_newest", F.lit(0))).select(
            *rows.columns
        )

    def _write_run(
        self,
        rows: DataFrame,
        latest_run: Row | None,
        batch_id: int | None = None,
        is_whole: bool = False,
        n_rows: int | None = None,
    ) -> Row:
        """Write ``rows`` under the next run number unused by any committed or uncommitted run."""
        candidate_ids = count(latest_run.run + 1 if latest_run else 1)
        run_id = next(n for n in candidate_ids if not self._has(f"rows/{_RUN}={n}"))
        if latest_run and not is_whole:
            base_run_id = latest_run.since
            buckets = latest_run.buckets
        elif self._layout is Layout.FLAT:
            base_run_id, buckets = run_id, 0
        else:
            base_run_id, buckets = run_id, self._new_buckets()
        if batch_id is None:
            batch_id = latest_run.last_batch if latest_run else -1
        run = Row(*_RUNS_SCHEMA)(
            run_id, base_run_id, buckets, batch_id, self._measures, rows.schema.toDDL()
        )
        self._write(rows, "rows", run, n_rows)
        return run

    def _new_buckets(self) -> int:
        return self._buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def _n_tasks(self, buckets: int, n_rows: int) -> int:
        """Return the task count, rounded up to a multiple of ``buckets``.

        Tasks and buckets use the same hash, so each task then writes to a single bucket.
        """
        return math.ceil(skew.task_count(self.spark, n_rows) / buckets) * buckets

    def _write(
        self, rows: DataFrame, dataset: str, run: Row, n_rows: int | None = None
    ) -> None:
        run_path = f"{self.path}/{dataset}/{_RUN}={run.run}"
        if not run.buckets:
            rows.write.parquet(run_path)
            return
        rows = rows.withColumn(_BUCKET, _bucket_id(run.buckets))
        n_tasks = self._n_tasks(run.buckets, n_rows or 0)
        if n_rows is None:
            rows = rows.hint("rebalance", n_tasks, "unit_id")
        elif self._layout is Layout.BY_COUNTY_SPLIT:
            # A key's rows compress well together, so split them only along existing partitions.
            key_partition_hash = F.xxhash64(*self._key, F.spark_partition_id())
            salt = F.pmod(key_partition_hash, F.lit(n_tasks // run.buckets)).cast("int")
            rows_with_task = rows.withColumn(
                "_task", salt * run.buckets + F.col(_BUCKET)
            )
            rows = rows_with_task.repartitionById(n_tasks, "_task").drop("_task")
        else:
            rows = rows.repartition(n_tasks, "unit_id")
        sort_cols = [name for name in self._order if name in rows.columns]
        rows.sortWithinPartitions(_BUCKET, *sort_cols).write.parquet(
            run_path, partitionBy=_BUCKET
        )

    def _finish(self, run: Row) -> Self:
        """Commit the run by appending its metadata as a single file, making its rows visible."""
        values = [
            F.lit(run[name]).cast(dtype).alias(name)
            for name, dtype in _RUNS_SCHEMA.items()
        ]
        run_metadata = self.spark.range(1, numPartitions=1).select(*values)
        run_metadata.write.parquet(f"{self.path}/runs", mode="append")
        return self


def _is_batch_committed(latest_run: Row | None, batch_id: int | None) -> bool:
    return (
        latest_run is not None
        and batch_id is not None
        and batch_id <= latest_run.last_batch
    )
