"""List, read and write directory trees of many small files on the executors.

Spark's ``binaryFile`` source collects the full listing on the driver and silently skips zero-byte
files. A review has to report those files, and often needs only a few counties from a large tree,
so tasks open files directly through Arrow file systems.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.session import temporary_folder
from covershift.sources.filesystem import (
    SharedPath,
    resolve_filesystem,
    map_concurrently,
)
from covershift.sources.listing import Tree, list_files, spread, temporary_tree

TASK_BYTES = 128 * 2**20

# Estimated cost of opening a file, in bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10
_FILES_PER_BATCH = 256
_MAX_NAME_BYTES = 255
# Arrow type names of object stores, which have no directories and expose a file only on close.
_OBJECT_STORES = ("s3", "gcs", "abfs")


def is_safe_path(path: Column) -> Column:
    """Check that a relative path cannot escape its root and is portable across file systems."""
    return F.forall(
        F.split(path, "/"),
        lambda segment: ~segment.isin("", ".", "..")
        & ~segment.contains("\0")
        & (F.octet_length(segment) <= _MAX_NAME_BYTES),
    )


class InputFolders:
    """Landing directories for map producers: one per edition, with a subdirectory per county.

    Files are identified by logical ``{edition}/{unit}/...`` paths, regardless of storage location.
    """

    def __init__(self, spark: SparkSession, edition_folders: Mapping[str, str]):
        self._spark = spark
        self._uris = {
            name: SharedPath(spark, path).uri for name, path in edition_folders.items()
        }

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "InputFolders":
        """Create a source that treats each subdirectory of ``root`` as an edition."""
        filesystem, base_path = resolve_filesystem(SharedPath(spark, root).uri)
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(base_path))
        ]
        return cls(spark, {name: f"{root}/{name}" for name in names})

    def listing(self) -> DataFrame:
        """List each file's ``file_path`` and ``size``. Unlistable directories have a null size."""
        return list_files(self._spark, self._uris)

    def read(self, suffix: str = "") -> DataFrame:
        """Read only the files whose names end in ``suffix``, with the same output as ``fetch``."""
        return self.read_where(F.col("file_path").endswith(suffix))

    def read_where(self, condition: Column) -> DataFrame:
        """Read files in ``listing`` that match ``condition``, with the same output as ``fetch``.

        Files are repartitioned to target ``TASK_BYTES`` per task. A directory that cannot be
        listed is returned as a row flagged ``unreadable``.
        """
        listing_failed = F.isnull("size")
        listing_df = self.listing().where(condition | listing_failed)
        cost_bytes = (
            listing_df.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
        )
        files_df = self._open(spread(listing_df, cost_bytes // TASK_BYTES + 1))
        return files_df.withColumn(
            "unreadable", F.col("unreadable") | listing_failed
        ).drop("size")

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Add ``content`` for each ``file_path``, null if the file is missing or ``unreadable``.

        No directory listing is performed.
        """
        return self._open(spread(paths_df))

    @contextmanager
    def fetching_batches(
        self, paths_df: DataFrame
    ) -> Iterator[Callable[[int], DataFrame]]:
        """Yield a function that fetches the files for a given ``batch`` of ``paths_df``."""
        yield lambda batch: self.fetch(paths_df.where(F.col("batch") == batch))

    def _open(self, paths_df: DataFrame) -> DataFrame:
        uris = self._uris

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = Tree(uris)
            for batch in batches:
                for start in range(0, len(batch), _FILES_PER_BATCH):
                    chunk = batch.slice(start, _FILES_PER_BATCH)
                    content, failed = zip(
                        *map_concurrently(tree.read, chunk["safe_path"].to_pylist())
                    )
                    chunk = chunk.append_column(
                        "content", pa.array(content, pa.binary())
                    )
                    yield chunk.append_column("unreadable", pa.array(failed))

        path = F.col("file_path")
        validated_df = paths_df.withColumn(
            "safe_path", F.when(is_safe_path(path), path)
        )
        schema = f"{validated_df.schema.toDDL()}, content binary, unreadable boolean"
        return validated_df.mapInArrow(read_partition, schema).drop("safe_path")


class ArchivedFiles:
    """Input files stored in a table with ``file_path`` and ``content`` columns."""

    def __init__(self, files_df: DataFrame):
        self._spark = files_df.sparkSession
        self._files = files_df.select("file_path", "content")

    def only(self, paths_df: DataFrame) -> "ArchivedFiles":
        """Filter the archive to the ``file_path`` values in ``paths_df``."""
        return ArchivedFiles(self._files.join(paths_df, "file_path", "left_semi"))

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Add ``content`` for each ``file_path``, null if the file is missing."""
        return paths_df.join(self._files, "file_path", "left")

    @contextmanager
    def fetching_batches(
        self, paths_df: DataFrame
    ) -> Iterator[Callable[[int], DataFrame]]:
        """Yield a function that fetches a given ``batch``. The archive is scanned only once."""
        fetched_df = self.fetch(paths_df)
        with temporary_folder(self._spark) as temp_dir:
            fetched_df.write.parquet(f"{temp_dir}/files", partitionBy="batch")
            files_df = self._spark.read.schema(fetched_df.schema).parquet(
                f"{temp_dir}/files"
            )
            yield lambda batch: files_df.where(F.col("batch") == batch)

    @contextmanager
    def unpacked(self) -> Iterator[InputFolders]:
        """Extract the archive to temporary ``InputFolders``, skipping files with unsafe paths."""
        with temporary_tree(self._spark) as root:
            written_df = write_files(
                self._files.where(is_safe_path(F.col("file_path"))), root
            )
            written_df.write.save(format="noop", mode="append")
            yield InputFolders.under(self._spark, root)

    def unsafe(self) -> DataFrame:
        """Return the files whose paths fail ``is_safe_path``."""
        return self._files.where(~is_safe_path(F.col("file_path")))


FileSource = InputFolders | ArchivedFiles


def put_files(
    filesystem: fs.FileSystem, files: Iterable[tuple[str, pa.Buffer]]
) -> None:
    """Write (path, content) pairs concurrently, creating each parent directory once.

    Object stores take one request per file. Other file systems use a temporary file and a rename.
    """

    def put(file: tuple[str, pa.Buffer]) -> None:
        with filesystem.open_output_stream(file[0], compression=None) as stream:
            stream.write(file[1])

    def put_and_rename(file: tuple[str, pa.Buffer]) -> None:
        temp_path = f"{posixpath.dirname(file[0])}/.{uuid.uuid4().hex}.partial"
        put((temp_path, file[1]))
        filesystem.move(temp_path, file[0])

    files = list(files)
    if filesystem.type_name in _OBJECT_STORES:
        map_concurrently(put, files)
    else:
        map_concurrently(
            filesystem.create_dir, list({posixpath.dirname(path) for path, _ in files})
        )
        map_concurrently(put_and_rename, files)


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Lazily write each row's ``content`` to its ``file_path`` under ``root``.

    Returns ``files_df`` without ``content``; an action on it triggers the writes, with no shuffle.
    Each write is atomic, so task retries and concurrent reads of an overwritten file are safe.
    """
    uri = SharedPath(files_df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            paths = (f"{base_path}/{path}" for path in batch["file_path"].to_pylist())
            put_files(
                filesystem,
                zip(paths, (content.as_buffer() for content in batch["content"])),
            )
            yield batch.drop_columns(["content"])

    path = F.col("file_path")
    safe_path = F.when(is_safe_path(path), path).otherwise(
        F.raise_error(F.concat(F.lit("Refusing to write to the unsafe path "), path))
    )
    output_df = files_df.withColumns(
        {"file_path": safe_path, "content": F.col("content").cast("binary")}
    )
    return output_df.mapInArrow(write_partition, output_df.drop("content").schema)
