"""Fault injection: run the regular writer on a file system that simulates a crash mid-publish."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from farelake.sources.filesystem import FileSystem, generate_unique_name
from farelake.sources.monthly_table import MonthlyTable
from farelake.trips.datasets import Lake


class SimulatedWriterCrash(BaseException):
    """A simulated process crash. Extends BaseException because the writer's error handlers must not catch it."""


class CrashingLake(Lake):
    """A lake whose writer crashes without cleanup right after moving its first monthly partition.

    `when_staged` is called after the new rows are staged, immediately before the commit.
    """

    def __init__(self, lake: Lake, when_staged: Callable[[], None]):
        super().__init__(lake.spark, lake.folder)
        table = lake.trip_table
        fs = _CrashingStorage(lake, when_staged)
        self.trip_table = MonthlyTable(
            lake.spark, table.root, table.schema, table.sort_by, fs
        )


class _CrashingStorage(FileSystem):
    def __init__(self, lake: Lake, when_staged: Callable[[], None]):
        super().__init__(lake.spark, lake.folder)
        self._when_staged = when_staged
        self._committed = False

    def move(self, source: str, target: str) -> None:
        """Move a path, crashing after the second move. The first is the commit; the second moves a partition."""
        if not self._committed:
            self._when_staged()
        super().move(source, target)
        if self._committed:
            raise SimulatedWriterCrash
        self._committed = True

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        yield f"{parent}/_staging/{generate_unique_name()}"
