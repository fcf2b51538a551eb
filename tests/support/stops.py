"""Simulate a process crash by stopping a job at a chosen commit."""

from contextlib import contextmanager

import pytest

from changeloom.sinks.tables import Table


class JobStopped(Exception):
    """The job was stopped by the test."""


@contextmanager
def stopping_at(path_end, after=False):
    """Raise ``JobStopped`` before or after each commit to a table path ending in ``path_end``."""
    original_commit = Table._commit

    def commit_or_stop(table, *args):
        should_stop = table.path.endswith(path_end)
        if after or not should_stop:
            original_commit(table, *args)
        if should_stop:
            raise JobStopped(table.path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_or_stop)
        yield
