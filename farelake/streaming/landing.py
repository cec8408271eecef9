"""Streaming source for files in the landing zone."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from farelake.functions.periods import Period
from farelake.operators.conform import union_all
from farelake.sources.footers import as_listing
from farelake.trips.datasets import Delivery, filter_by_periods
from farelake.trips.rules import DEFAULT_LIMITS, Limits
from farelake.trips.schema import SCHEMA_VERSION_COLUMNS, SCHEMA_VERSION_MONTH_GLOBS

# By default Spark ignores files over a week older than the newest it has seen, which could skip a copied backfill.
_MAX_FILE_AGE = "36500d"


class Landing(Delivery):
    """A folder of incoming Parquet files that exposes the `Delivery` interface with streaming DataFrames.

    There is one stream per schema version (v1, v2, v3), each reading from three locations: that version's
    monthly files at the top level of the folder, its raw table, and a subfolder named after the version,
    which is useful for redeliveries. A row's month comes from its `source_file` column if present, and
    otherwise from the file name. Files must appear atomically, for example through a rename. Files with
    other extensions are ignored.

    Files of `paused` schema versions are deferred to a later start. This lets a job go live on recent data
    and backfill the history when the cluster has capacity.

    Monitors validate trips against `limits`, so they match a lake's reports when given that lake's limits.
    Ingest jobs always use the limits of their target lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int | None = None,
        paused: Collection[str] = (),
        limits: Limits = DEFAULT_LIMITS,
    ):
        if unknown_versions := set(paused) - SCHEMA_VERSION_COLUMNS.keys():
            raise ValueError(f"unknown eras: {', '.join(sorted(unknown_versions))}")
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch
        self.paused = frozenset(paused)
        self._limits = limits

    def limits(self) -> Limits:
        return self._limits

    def sources(self, periods: Sequence[Period] | None = None) -> list[DataFrame]:
        streams = [self._era_stream(version) for version in SCHEMA_VERSION_COLUMNS]
        return (
            streams
            if periods is None
            else [filter_by_periods(stream, periods) for stream in streams]
        )

    def arrivals(self) -> DataFrame:
        """Return a streaming file listing, for jobs that validate each file before reading it."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        streams = (
            self._reader(schema).format("binaryFile").load(pattern)
            for pattern in self.patterns()
        )
        return union_all(map(as_listing, streams))

    def patterns(self) -> list[str]:
        """Return one input path glob per schema version."""
        return [self._era_pattern(version) for version in SCHEMA_VERSION_COLUMNS]

    def _reader(self, schema: str) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema).options(
            pathGlobFilter="*.parquet",
            recursiveFileLookup=True,
            maxFileAge=_MAX_FILE_AGE,
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def _era_stream(self, version: str) -> DataFrame:
        columns = SCHEMA_VERSION_COLUMNS[version]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {"source_file": "string", **columns}.items()
        )
        stream_df = self._reader(schema).parquet(self._era_pattern(version))
        return stream_df.selectExpr(
            "coalesce(source_file, _metadata.file_name) AS source_file", *columns
        )

    def _era_pattern(self, version: str) -> str:
        """Return the input path glob for a schema version.

        The checkpoint fixes the number of sources, so a paused version keeps its stream but matches no files.
        """
        path_globs = [
            f"yellow_tripdata_{SCHEMA_VERSION_MONTH_GLOBS[version]}.parquet",
            f"raw_trips_{version}.parquet",
            version,
        ]
        return f"{self.folder}/{{{'_paused' if version in self.paused else ','.join(path_globs)}}}"
