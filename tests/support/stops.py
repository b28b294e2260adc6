"""Helpers to record a job's table commits and inject a failure just before a chosen commit."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from deckwright.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def record_commits() -> Iterator[list[str]]:
    """Record the last three path segments of each committed table, in commit order."""
    commits = []
    with _patch_before_commit(
        lambda uri: commits.append("/".join(uri.split("/")[-3:]))
    ):
        yield commits


def fail_at_commit(table_name: str, skip: int = 0) -> AbstractContextManager:
    """Allow `skip` commits to the table, then raise `Stopped` instead of the next commit."""
    commit_counter = count()

    def inject_failure(uri: str) -> None:
        if uri.endswith(f"/{table_name}") and next(commit_counter) == skip:
            raise Stopped

    return _patch_before_commit(inject_failure)


def _patch_before_commit(hook: Callable[[str], None]) -> AbstractContextManager:
    original_commit = Table.commit

    def commit(table: Table, version):
        hook(table.location.uri)
        return original_commit(table, version)

    return patch.object(Table, "commit", commit)
