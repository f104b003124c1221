"""Fault injection helpers for failing a job at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ridelake.storage.table import Table


@contextmanager
def stops_before_committing(table_name: str) -> Iterator[None]:
    """Inject an error between the table's write and commit, and assert the enclosed job fails."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args, **kwargs):
        if table.location.path.endswith(f"/{table_name}"):
            raise OSError("stopped for the test")
        return original_commit(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
