"""Paginated listing of many small files, so that no process holds a whole edition in memory.

Each edition's directory is streamed in pages, and its county directories are distributed across
tasks. A task traverses several of them concurrently. If one turns out to be large, the task returns
its remaining subdirectories as pending, and they are redistributed. Empty files are listed too.
"""

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.session import materialize, temporary_folder
from covershift.sources.filesystem import (
    SharedPath,
    resolve_filesystem,
    map_concurrently,
)

PAGE_ENTRIES = 256
WALK_ENTRIES = 4096

_FOLDERS_AT_ONCE = 256
_SPOOLED_NAMES = 2**16
_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "pending": pa.bool_()}
)
_ENTRY_DDL = "file_path string, size bigint, pending boolean"

Entry = tuple[str, int | None, bool]


def spread(paths_df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition paths across all cores: the listing is small, but opening the files is costly."""
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(max(parallelism, min_partitions), "file_path")


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a mounted filesystem, whose listings the OS can stream."""
    return uri.startswith("file:")


class Tree:
    """Per-task filesystem view that resolves ``{edition}/...`` against each edition's root."""

    def __init__(self, uris: Mapping[str, str]):
        self._uris = uris
        self._roots = {
            edition: resolve_filesystem(uri) for edition, uri in uris.items()
        }

    def walk(self, path: str, limit: int) -> Iterator[Entry]:
        """Yield the files under ``path``, leaving directories pending after ``limit`` entries.

        If ``path`` is a file, yield its own entry. If it is a directory that cannot be fully
        listed, also yield an entry for it with a null size.
        """
        dir_stack = [path]
        n_entries = 0
        is_complete = True
        while dir_stack:
            try:
                for child, size in self._children(dir_stack.pop()):
                    n_entries += 1
                    if size is None and n_entries <= limit:
                        dir_stack.append(child)
                    else:
                        yield os.fsencode(child).decode(
                            errors="replace"
                        ), size, size is None
            except OSError:
                is_complete = False
        if not is_complete:
            yield path, None, False

    def read(self, path: str | None) -> tuple[bytes | None, bool]:
        """Return a file's bytes (None if unavailable) and whether it exists but is unreadable."""
        if path is None or path.partition("/")[0] not in self._roots:
            return None, False
        filesystem, resolved_path = self._locate(path)
        try:
            with filesystem.open_input_stream(
                resolved_path, compression=None
            ) as stream:
                return stream.read(), False
        except OSError:
            return None, _may_be_file(filesystem, resolved_path)

    def _children(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each directory entry; subdirectories have a size of None."""
        filesystem, resolved_path = self._locate(path)
        info = filesystem.get_file_info(resolved_path)
        if info.is_file:
            yield path, info.size
        elif info.type != fs.FileType.Directory:
            return
        elif is_mounted(self._uris[path.partition("/")[0]]):
            with os.scandir(resolved_path) as entries:
                for entry in entries:
                    if entry.is_file():
                        yield f"{path}/{entry.name}", entry.stat().st_size
                    elif entry.is_dir():
                        yield f"{path}/{entry.name}", None
        else:
            for child in filesystem.get_file_info(fs.FileSelector(resolved_path)):
                yield f"{path}/{child.base_name}", child.size if child.is_file else None

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        edition, separator, relative_path = path.partition("/")
        filesystem, root = self._roots[edition]
        return filesystem, root + separator + relative_path


def _may_be_file(filesystem: fs.FileSystem, real: str) -> bool:
    try:
        return filesystem.get_file_info(real).is_file
    except OSError:
        return True


def pages(walks: Iterable[Iterator[Entry]]) -> Iterator[list[Entry]]:
    """Yield all entries in batches, reading up to a page each from several ``walks`` at a time."""
    walks, active = iter(walks), []
    while active := [*active, *islice(walks, _FOLDERS_AT_ONCE - len(active))]:
        fetched_pages = map_concurrently(
            lambda walk: list(islice(walk, PAGE_ENTRIES)), active
        )
        active = [
            walk
            for walk, page in zip(active, fetched_pages)
            if len(page) == PAGE_ENTRIES
        ]
        if any(fetched_pages):
            yield [entry for page in fetched_pages for entry in page]


def _expand_pending_entries(
    entries: DataFrame, uris: Mapping[str, str], limit: int
) -> DataFrame:
    """Replace each pending row in ``entries`` with the entries listed under its path."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(uris)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for page in pages(
            tree.walk(row[0], limit) if row[2] else iter([row]) for row in rows
        ):
            yield pa.record_batch([*map(list, zip(*page))], _ENTRY_SCHEMA)

    return entries.mapInArrow(expand_partition, _ENTRY_DDL)


def _mark_pending(paths_df: DataFrame) -> DataFrame:
    return paths_df.withColumns(
        {"size": F.lit(None).cast("bigint"), "pending": F.lit(True)}
    )


def _list_top_level_entries(
    spark: SparkSession, uris: Mapping[str, str], spool: str
) -> DataFrame:
    """List the immediate children of each edition's directory.

    Arrow can only list a remote directory all at once. Hadoop's client uses the store's native
    pagination, so it is used to spool remote listings to files, one page at a time.
    """
    streamed_editions = []
    for edition_index, (edition, uri) in enumerate(uris.items()):
        if is_mounted(uri) or not (root := SharedPath.from_uri(spark, uri)).is_folder():
            streamed_editions.append(edition)
            continue
        for page, names in enumerate(root.pages(_SPOOLED_NAMES)):
            lines = (json.dumps({"file_path": f"{edition}/{name}"}) for name in names)
            SharedPath(spark, f"{spool}/{edition_index}-{page}.json").create_text(
                "\n".join(lines)
            )
    path_col = (
        F.lit(streamed_editions)
        .cast("array<string>")[F.col("id").cast("int")]
        .alias("file_path")
    )
    roots_df = spark.range(
        len(streamed_editions), numPartitions=max(len(streamed_editions), 1)
    ).select(path_col)
    spooled_df = spark.read.schema("file_path string").json(spool)
    return _expand_pending_entries(_mark_pending(roots_df), uris, limit=0).union(
        _mark_pending(spooled_df)
    )


def list_files(spark: SparkSession, uris: Mapping[str, str]) -> DataFrame:
    """Return ``file_path`` (as ``{edition}/...``) and ``size`` for every file under ``uris``.

    A directory that cannot be fully listed produces a row with a null size. No file is opened.
    """
    listing_dfs = []
    with temporary_folder(spark) as spool:
        entries_df = _list_top_level_entries(spark, uris, spool)
        while not listing_dfs or not entries_df.isEmpty():
            listing_dfs.append(
                materialize(
                    _expand_pending_entries(spread(entries_df), uris, WALK_ENTRIES)
                )
            )
            entries_df = listing_dfs[-1].where("pending")
    return reduce(DataFrame.union, listing_dfs).where(~F.col("pending")).drop("pending")


@contextmanager
def temporary_tree(spark: SparkSession) -> Iterator[str]:
    """Yield a ``temporary_folder`` for editions of many files, cleaned up by Spark tasks on exit.

    A single process would take longer to delete the files than the tasks took to write and read
    them.
    """
    with temporary_folder(spark) as root:
        yield root
        uri = SharedPath(spark, root).uri

        def delete_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base = resolve_filesystem(uri)

            def delete_directory(directory: str) -> None:
                # Best effort: anything left over is deleted with the root directory.
                with suppress(OSError):
                    filesystem.delete_dir(f"{base}/{directory}")

            for batch in batches:
                map_concurrently(delete_directory, batch["file_path"].to_pylist())
                yield batch.slice(0, 0)

        filesystem, base = resolve_filesystem(uri)
        names = [
            e.base_name
            for e in filesystem.get_file_info(fs.FileSelector(base))
            if not e.is_file
        ]
        edition_uris = {name: SharedPath(spark, f"{root}/{name}").uri for name in names}
        with temporary_folder(spark) as spool:
            dirs_df = spread(
                _list_top_level_entries(spark, edition_uris, spool).where("pending")
            )
            dirs_df.mapInArrow(delete_directories, _ENTRY_DDL).write.save(
                format="noop", mode="append"
            )
