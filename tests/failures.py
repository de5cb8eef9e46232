"""Fault injection for simulating a job crash at a chosen commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from covershift.sources.store import StoredTable


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_commit(table: str, skip: int = 0, after: bool = False):
    """Allow ``skip`` commits to a path ending in ``table``, then raise ``Stop`` on the next one.

    The crash occurs just before the commit takes effect, or just after it if ``after`` is set.
    """
    original_finish = StoredTable._finish
    commit_counter = count()

    def finish_or_raise(stored_table: StoredTable, run) -> StoredTable:
        should_fail = stored_table.path.endswith(table) and next(commit_counter) == skip
        if after or not should_fail:
            original_finish(stored_table, run)
        if should_fail:
            raise Stop
        return stored_table

    with patch.object(StoredTable, "_finish", finish_or_raise):
        yield
