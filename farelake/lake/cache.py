"""Cache of report results that remain valid until the lake changes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.lake.versions import get_lake_version
from farelake.sources.filesystem import FileSystem
from farelake.sources.parquet import write_atomically
from farelake.trips.datasets import Lake


class Answer(NamedTuple):
    """A report's rows and whether the lookup was a cache hit."""

    rows: DataFrame
    from_cache: bool


class ReportCache:
    """Report results cached in `folder`, keyed by lake version and reusable across sessions.

    No explicit invalidation is needed: any change to the lake produces a new version and so a cache miss.
    """

    def __init__(self, lake: Lake, folder: str):
        if not lake.has("trips"):
            raise FileNotFoundError(f"{lake.folder} is not a stored lake")
        self.lake = lake
        self.folder = folder.rstrip("/")
        self._files = FileSystem(lake.spark, self.folder)

    def answer_query(
        self, query: Callable[..., DataFrame], **options: object
    ) -> Answer:
        """Return the current result of a named query on the lake, cached separately for each set of options."""
        options_hash = hashlib.sha256(
            repr(sorted(options.items())).encode()
        ).hexdigest()[:16]
        return self.answer(
            f"{query.__name__}-{options_hash}",
            lambda lake: query(lake.spark, lake.folder, **options),
        )

    def answer(
        self, cache_key: str, build_report: Callable[[Lake], DataFrame]
    ) -> Answer:
        """Return a report's current result. `cache_key` must uniquely identify the report and its parameters."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", cache_key):
            raise ValueError(f"{cache_key!r} cannot serve as a folder name")
        while True:
            version = get_lake_version(self.lake)
            cache_path = f"{self.folder}/{cache_key}/{version}"
            if self._files.exists(cache_path):
                return Answer(self.lake.spark.read.parquet(cache_path), from_cache=True)
            result_df = build_report(self.lake)
            # Building the plan pinned its input files. They match `version` unless there was a concurrent write.
            if get_lake_version(self.lake) == version:
                with suppress(FileExistsError):
                    write_atomically(result_df, cache_path)
                return Answer(
                    self.lake.spark.read.schema(result_df.schema).parquet(cache_path),
                    from_cache=False,
                )
