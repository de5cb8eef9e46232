"""Spark session setup and the shared directory for intermediate job results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from covershift.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most stages, so a larger cache avoids recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # One county can hold a third of all rows. Split skewed join partitions even if that adds a
    # shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is always accepted, so streaming state is never evicted and must be stored off
    # the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "covershift") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect job results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def start_session() -> SparkSession:
    """Get or create a session. A new local session defaults to one shuffle partition per core."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = session_builder().getOrCreate()
    conf_key = "spark.sql.shuffle.partitions"
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(conf_key, None) is None
    ):
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="covershift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/covershift-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the shared directory and delete it on exit."""
    with SharedPath(spark, shared_folder(spark)).temporary_child(
        "covershift-"
    ) as temp_dir:
        yield str(temp_dir)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new shared path."""
    return out_dir.rstrip("/") if out_dir else new_shared_path(spark)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
