"""Streaming sources for landing folders and replays of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from covershift.schemas import SCHEMAS
from covershift.sources.filesystem import SharedPath

MAX_BATCH_BYTES = 64 * 2**30
_PIECES = 6


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, and stop it after processing all available input."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _files(spark: SparkSession, schema: str, batch_bytes: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def watch_table(
    spark: SparkSession,
    table: str,
    landing_folder: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of ``table``."""
    return _files(spark, SCHEMAS[table], batch_bytes).parquet(landing_folder)


def watch_input_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stream files under ``root`` as rows of ``file_path``, ``modified_at`` and ``content``.

    Files must be moved into place atomically. Spark's file source skips empty files.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _files(spark, schema, MAX_BATCH_BYTES).format("binaryFile")
    relative_path = F.substr("path", F.lit(len(str(SharedPath(spark, root))) + 2))
    return reader.load(root, recursiveFileLookup=True).select(
        relative_path.alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def _get_or_persist_value(file: SharedPath, initial_value: int) -> int:
    if not file.exists():
        file.create_text(str(initial_value))
    return int(file.read_text())


def _check_files_unchanged(
    spark: SparkSession, path: str, manifest_path: SharedPath
) -> None:
    """Validate file sizes and modification times against the manifest, and record new files.

    Streams track files by name and would silently skip a modified file.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .drop("content")
    )
    if manifest_path.exists():
        manifest = spark.read.schema(files.schema).parquet(str(manifest_path))
        files = files.join(manifest, files.columns, "left_anti")
        if modified_file := files.join(manifest, "path", "left_semi").first():
            raise ValueError(
                f"{modified_file.path} was rewritten after it was replayed"
            )
    files.write.parquet(str(manifest_path), mode="append")


def replay_table(
    spark: SparkSession,
    table: str,
    path: str,
    work_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay the ``table`` at ``path`` as a stream, for a backfill that can resume as it grows.

    Files are streamed in place. Batches are limited to the smaller of ``batch_bytes`` and half the
    table size, and larger files are first split into chunks under ``work_dir``. The stream always
    unions both sources, and the first run persists the size threshold, so each file is processed
    exactly once as the table grows. The table must only grow by adding files: a file of any size
    that was modified since an earlier run raises ``ValueError``.
    """
    table_path = SharedPath(spark, path)
    replay_dir = SharedPath(spark, f"{work_dir}/_replay/{table}")
    chunks_dir = replay_dir / "pieces"
    _check_files_unchanged(spark, path, replay_dir / "seen")

    def get_batch_bytes(source: SharedPath) -> int:
        return min(batch_bytes, source.size() // 2 + 1)

    # The file source rejects a path to a single file but accepts a glob that matches it.
    path_glob = f"{str(table_path)[:-1]}[{str(table_path)[-1]}]"
    is_large = F.col("_metadata.file_size") > _get_or_persist_value(
        replay_dir / "cut_above", get_batch_bytes(table_path)
    )
    reader = spark.read.schema(SCHEMAS[table])
    n_rows = reader.parquet(path).where(is_large).count()
    run_available_now(
        watch_table(spark, table, path_glob)
        .where(is_large)
        .writeStream.format("parquet")
        .option("path", str(chunks_dir))
        .option("checkpointLocation", str(replay_dir / "checkpoint"))
        .option("maxRecordsPerFile", n_rows // _PIECES + 1)
    )
    small_file_stream = watch_table(
        spark, table, path_glob, get_batch_bytes(table_path)
    ).where(~is_large)
    return small_file_stream.unionByName(
        watch_table(spark, table, str(chunks_dir), get_batch_bytes(chunks_dir))
    )
