"""Path operations on the cluster's file system, using Spark's Hadoop client."""

import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MAX_IO_THREADS = 16

_FAST_OPERATION_SECONDS = 0.002


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and path, as Python tasks have no Hadoop client."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def map_concurrently(operation: Callable, items: Sequence) -> list:
    """Apply ``operation`` to each item on up to ``MAX_IO_THREADS`` threads, keeping result order.

    A worker is added whenever all others are blocked, and exits after a fast operation. Remote
    stores therefore use all threads, while a fast disk uses one, avoiding GIL contention.
    """
    results = [None] * len(items)
    queue = deque(enumerate(items))

    def run_worker(keep_alive: bool) -> None:
        while True:
            try:
                index, item = queue.popleft()
            except IndexError:
                return
            start_time = time.monotonic()
            results[index] = operation(item)
            if (
                not keep_alive
                and time.monotonic() - start_time < _FAST_OPERATION_SECONDS
            ):
                return

    with ThreadPoolExecutor(MAX_IO_THREADS) as pool:
        futures = {pool.submit(run_worker, keep_alive=True)}
        try:
            while futures:
                n_queued = len(queue)
                done, futures = wait(
                    futures, _FAST_OPERATION_SECONDS if n_queued else None
                )
                for future in done:
                    future.result()
                if 0 < n_queued == len(queue) and len(futures) < MAX_IO_THREADS:
                    futures.add(pool.submit(run_worker, keep_alive=False))
        finally:
            queue.clear()
    return results


class SharedPath:
    """A file or directory in storage accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def pages(self, page_size: int) -> Iterator[list[str]]:
        """Lazily yield this directory's entry names in pages of up to ``page_size``."""
        entries = self._fs.listStatusIterator(self._path)
        page = []
        while entries.hasNext():
            page.append(entries.next().getPath().getName())
            if len(page) == page_size:
                yield page
                page = []
        if page:
            yield page

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        child.make_folder()
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file atomically. Raise ``OSError`` if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}-pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")
