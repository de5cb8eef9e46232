"""Tests for paginated listing and concurrent file I/O. All directories and files are synthetic."""

import os
import threading
import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from covershift.plans.intake import inventory_input_folders
from covershift.sources import listing
from covershift.sources.filesystem import MAX_IO_THREADS, SharedPath, map_concurrently
from covershift.sources.folders import ArchivedFiles, InputFolders, put_files
from tests.builders import (
    COUNTY,
    NEW_FIRST_PERIOD,
    NEW_SECOND_PERIOD,
    as_dict,
    rat_path,
    collect_tuples,
)


def create_files(root: Path, sizes: dict[str, int]) -> dict[str, int]:
    for path, size in sizes.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(bytes(size))
    return sizes


def test_edition_listing_yields_pages_lazily(tmp_path, monkeypatch):
    sizes = create_files(
        tmp_path, {f"e/{n}/file": 0 for n in range(3 * listing.PAGE_ENTRIES)}
    )
    scandir, scanned = os.scandir, []

    @contextmanager
    def spy_scandir(directory):
        with scandir(directory) as entries:
            yield (scanned.append(entry) or entry for entry in entries)

    monkeypatch.setattr(os, "scandir", spy_scandir)
    pages = listing.pages(
        [listing.Tree({"e": (tmp_path / "e").as_uri()}).walk("e", limit=0)]
    )
    first_page = next(pages)
    assert len(first_page) == len(scanned) == listing.PAGE_ENTRIES
    assert sorted(sum(pages, first_page)) == sorted(
        (os.path.dirname(p), None, True) for p in sizes
    )


def test_walk_marks_directories_beyond_limit_as_pending(tmp_path):
    create_files(tmp_path, {f"e/hot/{n}/file": n for n in range(10)})
    entries = list(
        listing.Tree({"e": (tmp_path / "e").as_uri()}).walk("e/hot", limit=4)
    )
    assert Counter(is_pending for _, _, is_pending in entries) == {False: 4, True: 6}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_large_county_listing_is_redistributed_without_losing_files(
    spark, tmp_path, monkeypatch, is_mounted
):
    sizes = {
        f"new %20é/hot/{a}/{b}/{c}": c
        for a in range(4)
        for b in range(4)
        for c in range(2)
    }
    sizes |= {f"old/{n}/input/table": n for n in range(7)} | {
        "old/_a\n.b": 0,
        "loose": 3,
    }
    create_files(tmp_path, sizes)
    (tmp_path / "old" / "vacant").mkdir()
    monkeypatch.setattr(listing, "WALK_ENTRIES", 3)
    monkeypatch.setattr(listing, "_SPOOLED_NAMES", 4)
    monkeypatch.setattr(listing, "is_mounted", lambda uri: is_mounted)
    editions = {
        name: str(tmp_path / name) for name in ("new %20é", "old", "loose", "absent")
    }
    assert (
        as_dict(InputFolders(spark, editions).listing(), "file_path", "size") == sizes
    )


def test_hadoop_listing_is_paginated(spark, tmp_path):
    create_files(tmp_path, dict.fromkeys("abcde", 0))
    pages = list(SharedPath(spark, str(tmp_path)).pages(2))
    assert [*map(len, pages)] == [2, 2, 1] and sorted(sum(pages, [])) == [*"abcde"]


def test_inventory_counts_empty_tables_and_unrecognized_files(spark, tmp_path):
    table_sizes = {
        rat_path(COUNTY, *NEW_FIRST_PERIOD): 40,
        rat_path(COUNTY, *NEW_SECOND_PERIOD): 0,
    }
    create_files(
        tmp_path, table_sizes | {f"2024ed/{COUNTY}/notes.txt": 2, "2024ed/stray": 0}
    )
    inventory_df = inventory_input_folders(spark, "", {"2024ed": f"{tmp_path}/2024ed"})
    assert collect_tuples(inventory_df) == [
        ("2024ed", None, 1, 0, 0, 0, True),
        ("2024ed", COUNTY, 3, 2, 1, 42, True),
    ]


def test_tasks_delete_unpacked_county_dirs_before_root_cleanup(spark, monkeypatch):
    temporary_child = SharedPath.temporary_child
    remaining_paths = []

    @contextmanager
    def spy_temporary_child(parent, prefix):
        with temporary_child(parent, prefix) as child:
            yield child
            root = Path(str(child).removeprefix("file:"))
            remaining_paths.extend(
                str(path.relative_to(root)) for path in root.rglob("*")
            )
        assert not root.exists()

    monkeypatch.setattr(SharedPath, "temporary_child", spy_temporary_child)
    paths = [rat_path(f"unit_{i}", *NEW_FIRST_PERIOD) for i in range(20)] + [
        "2024ed/stray"
    ]
    files_df = spark.createDataFrame(
        [(path, b"1") for path in paths], ["file_path", "content"]
    )
    with ArchivedFiles(files_df).unpacked() as folders:
        listing_df = folders.listing()
    assert as_dict(listing_df, "file_path", "size") == dict.fromkeys(paths, 1)
    assert sorted(remaining_paths) == ["2024ed", "2024ed/stray"]


def test_map_concurrently_preserves_order_and_propagates_errors():
    assert (
        map_concurrently(abs, range(0, -50, -1)) == list(range(50))
        and map_concurrently(abs, []) == []
    )
    with pytest.raises(TypeError):
        map_concurrently(abs, [*range(50), None])


def test_fast_operations_run_mostly_on_one_thread():
    calls_per_thread = Counter(
        map_concurrently(lambda _: threading.get_ident(), range(50_000))
    )
    assert max(calls_per_thread.values()) > 45_000


def test_slow_operations_use_exactly_max_io_threads():
    def get_thread_id_after_delay(_) -> int:
        time.sleep(0.3)
        return threading.get_ident()

    assert (
        len(set(map_concurrently(get_thread_id_after_delay, range(3 * MAX_IO_THREADS))))
        == MAX_IO_THREADS
    )


def test_failure_cancels_pending_operations():
    started = []

    def fail_on_second_item(index: int) -> None:
        started.append(index)
        if index == 1:
            raise OSError("refused")
        time.sleep(0.05)

    with pytest.raises(OSError, match="refused"):
        map_concurrently(fail_on_second_item, range(1000))
    assert len(started) < 500


class InstrumentedStore:
    """Records requests and blocks each write until ``MAX_IO_THREADS`` writes are in flight."""

    def __init__(self, type_name: str):
        self.type_name, self.requests = type_name, []
        self._together = threading.Barrier(MAX_IO_THREADS, timeout=30)

    def __getattr__(self, method_name: str):
        def forward(*args, **kwargs):
            self.requests.append(method_name)
            if method_name == "open_output_stream":
                self._together.wait()
            return getattr(fs.LocalFileSystem(), method_name)(*args, **kwargs)

        return forward


@pytest.mark.parametrize("kind", ["local", "s3"])
def test_put_files_writes_concurrently_with_minimal_requests(tmp_path, kind):
    files = {f"{tmp_path}/{n % 2}/{n}.csv": bytes(n) for n in range(3 * MAX_IO_THREADS)}
    for path in files:
        Path(path).parent.mkdir(exist_ok=True)
    store = InstrumentedStore(kind)
    put_files(store, [(path, pa.py_buffer(content)) for path, content in files.items()])
    extra_requests = {"create_dir": 2, "move": len(files)} if kind == "local" else {}
    assert (
        Counter(store.requests) == {"open_output_stream": len(files)} | extra_requests
    )
    assert {str(file): file.read_bytes() for file in tmp_path.glob("*/*")} == files
