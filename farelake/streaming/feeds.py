"""Streaming jobs that ingest trips. They watch for new files and validate each one as the batch ingest does."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake import errors
from farelake.functions.clock import to_calendar_date
from farelake.functions.hashing import row_hash
from farelake.functions.periods import PERIOD_COLUMNS, collect_distinct_periods
from farelake.lake.history import get_current_editions
from farelake.lake.load import load_periods
from farelake.operators.bags import anti_join_rows
from farelake.operators.joins import prefilter_by_hash
from farelake.sources.filesystem import FileSystem, generate_unique_name
from farelake.sources.footers import list_table_files
from farelake.sources.monthly_table import MonthlyTable, regroup_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import materialize, create_local_dataframe
from farelake.streaming.base import StreamJob
from farelake.trips.datasets import (
    Lake,
    MonthlyFiles,
    SourceFile,
    describe_sources,
    scan_sources,
)
from farelake.trips.rules import to_trips
from farelake.trips.schema import PICKUP, TRIP_FIELDS

RECEIPT_SCHEMA = "file_path string, edition string, is_month boolean, error string"


class LakeIngest(StreamJob):
    """Incrementally ingest incoming files into the lake in the job's folder, using the lake's quality limits.

    A monthly file is a full version of its month and overwrites that partition. If there are several, the latest one
    that loads successfully is used. A file overwritten in place is detected on the next batch or start, because Spark
    reports each path only once. Rows from a file with a `source_file` column are appended to their months exactly once.

    A file that is unreadable, lacks a required column or contains an invalid value is rejected: no trips are written,
    the job continues, and the error is recorded in `receipts`. The lake has the same layout as the batch ingest and no
    sink log, so reports and maintenance jobs work on it.
    """

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.folder)

    @cached_property
    def stream_id(self) -> str:
        """The streaming query id from the checkpoint, which is stable across restarts."""
        return json.loads(
            FileSystem(self.spark, self.folder).read_text(
                f"{self.checkpoint_folder}/metadata"
            )
        )["id"]

    def stream(self) -> DataFrame:
        return self.landing.arrivals()

    def start(self, every: str | None = None) -> StreamingQuery:
        self._take_overwritten()
        return super().start(every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The idempotency token includes the stream id, because an earlier checkpoint may have used the same batch id.
        token = f"{self.stream_id}-{batch_id}"
        self._take_overwritten()
        if not self.lake.has(f"receipts/{token}"):
            self._take(describe_sources(batch_df), token)

    def result(self) -> DataFrame:
        return self.lake.trips()

    def receipts(self) -> DataFrame:
        """Return the ingestion log: one row per processed file version, with `error` set for rejected files."""
        if not self.lake.has("receipts"):
            return create_local_dataframe(self.spark, [], RECEIPT_SCHEMA)
        return self.spark.read.schema(RECEIPT_SCHEMA).parquet(
            f"{self.folder}/receipts", recursiveFileLookup=True
        )

    def store(self, files: Sequence[SourceFile], token: str) -> dict[SourceFile, str]:
        """Load files that passed footer validation and return the error message for each one that fails to load."""
        monthly_files = [file for file in files if _is_monthly_file(file)]
        return self._replace_months(monthly_files) | self._add_files(
            [file for file in files if not _is_monthly_file(file)], token
        )

    def add(self, trips: DataFrame, token: str) -> None:
        self.lake.trip_table.append_once(regroup_by_month(trips), token)

    def _take(self, files: Sequence[SourceFile], token: str) -> None:
        if files:
            failures = {
                file: error for file in files if (error := _find_file_error(file))
            }
            failures |= self.store(
                [file for file in files if file not in failures], token
            )
            receipts = [
                (file.path, file.edition, _is_monthly_file(file), failures.get(file))
                for file in files
            ]
            receipts_df = create_local_dataframe(self.spark, receipts, RECEIPT_SCHEMA)
            write_atomically(receipts_df.coalesce(1), f"{self.folder}/receipts/{token}")

    def _take_overwritten(self) -> None:
        """Reprocess monthly files whose path is in the ingestion log but whose current version is not."""
        monthly_receipts = self.receipts().filter("is_month")
        if not monthly_receipts.isEmpty():
            existing_files = list_table_files(
                self.spark, *self.landing.patterns()
            ).join(monthly_receipts, "file_path", "left_semi")
            current_versions = existing_files.withColumn(
                "edition", F.concat_ws("-", "size_bytes", "modified")
            )
            self._take(
                describe_sources(
                    current_versions.join(
                        monthly_receipts, ["file_path", "edition"], "left_anti"
                    )
                ),
                generate_unique_name(),
            )

    def _replace_months(self, files: Sequence[SourceFile]) -> dict[SourceFile, str]:
        """Overwrite each month with its latest file, falling back to earlier files on failure.

        Versions already current in the lake's log are skipped, so a replayed batch preserves rows appended since.
        """
        if not files:
            return {}
        delivery = MonthlyFiles(
            self.spark, self.landing.folder, {file.period: file for file in files}
        )
        loaded_origins = {
            period: entry.notes
            for period, entry in get_current_editions(self.lake).items()
        }
        pending_periods = [
            period
            for period in delivery.periods()
            if loaded_origins.get(period) != delivery.origin(period)
        ]
        errors_by_period = load_periods(self.lake, delivery, pending_periods)
        failures = {
            delivery.files[period]: error for period, error in errors_by_period.items()
        }
        fallback_files = [
            file
            for file in files
            if file.period in errors_by_period and file not in failures
        ]
        return failures | self._replace_months(fallback_files)

    def _add_files(
        self, files: Sequence[SourceFile], token: str
    ) -> dict[SourceFile, str]:
        """Append all files in one job. On a data error, check them individually and retry without the bad files."""
        try:
            if files:
                self.add(self._trips_of(files), token)
            return {}
        except errors.SPARK_ERRORS as error:
            failures = self._unloadable(files) if errors.is_data_error(error) else {}
            if not failures:
                raise
        return failures | self._add_files(
            [file for file in files if file not in failures], token
        )

    def _unloadable(self, files: Sequence[SourceFile]) -> dict[SourceFile, str]:
        failures = {}
        for file in files:
            try:
                self._trips_of([file]).write.format("noop").mode("append").save()
            except errors.SPARK_ERRORS as error:
                if not errors.is_data_error(error):
                    raise
                failures[file] = errors.format_error_message(error)
        return failures

    def _trips_of(self, files: Sequence[SourceFile]) -> DataFrame:
        monthly_dfs = scan_sources(self.spark, filter(_is_monthly_file, files))
        raw_table_dfs = scan_sources(
            self.spark, (file for file in files if not _is_monthly_file(file))
        )
        tagged_monthly_dfs = [
            df.withColumn("source_file", F.col("_metadata.file_name"))
            for df in monthly_dfs
        ]
        return to_trips(tagged_monthly_dfs + raw_table_dfs, self.lake.limits())


class DistinctTrips(LakeIngest):
    """Append-only ingest that deduplicates trips against the lake's full history.

    The job maintains an index with the pickup date and row hash of each stored trip. A batch looks up only its own
    dates, and stored trips are read only to verify hash matches. This avoids copying the history into a state store.
    """

    @cached_property
    def index(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark,
            f"{self.folder}/trip_hashes",
            "day date, hash bigint",
            sort_by=["day"],
        )

    def store(self, files: Sequence[SourceFile], token: str) -> dict[SourceFile, str]:
        return self._add_files(files, token)

    def add(self, trips: DataFrame, token: str) -> None:
        table = self.lake.trip_table
        if table.finish_append(token):
            return
        with table.stage(regroup_by_month(trips.distinct())) as staged_table:
            hash_matches = self._hits(staged_table)
            if hash_matches is None:
                self._append(staged_table, token)
                return
            existing_trips = prefilter_by_hash(
                table.read(collect_distinct_periods(hash_matches)),
                _trip_hash(),
                hash_matches.select("hash"),
            )
            with table.stage(
                anti_join_rows(staged_table.read(), existing_trips).transform(
                    regroup_by_month
                )
            ) as deduplicated_table:
                self._append(deduplicated_table, token)

    def _hits(self, staged_table: MonthlyTable) -> DataFrame | None:
        """Return index entries for staged trips whose hash is already indexed, or None if there are no matches."""
        table = self.lake.trip_table
        overlapping_periods = sorted(set(staged_table.periods()) & set(table.periods()))
        if not overlapping_periods:
            return None
        if unindexed_periods := sorted(
            set(overlapping_periods) - set(self.index.periods())
        ):
            self.index.replace(
                _build_index_entries(table.read(unindexed_periods)), unindexed_periods
            )
        staged_entries = materialize(
            _build_index_entries(staged_table.read(overlapping_periods))
        )
        days = [day for (day,) in staged_entries.select("day").distinct().collect()]
        existing_entries = self.index.read(overlapping_periods).filter(
            F.col("day").isin(days)
        )
        hash_matches = materialize(
            staged_entries.join(
                prefilter_by_hash(
                    existing_entries, F.col("hash"), staged_entries.select("hash")
                ),
                "hash",
                "semi",
            )
        )
        return None if hash_matches.isEmpty() else hash_matches

    def _append(self, staged_table: MonthlyTable, token: str) -> None:
        """Append the index entries first, then the trips.

        An orphaned index entry only costs an extra lookup, whereas an unindexed trip would allow duplicates.
        """
        self.index.append_once(_build_index_entries(staged_table.read()), token)
        self.lake.trip_table.append(staged_table, token)


def _trip_hash() -> Column:
    return row_hash(field.name for field in TRIP_FIELDS)


def _build_index_entries(trips: DataFrame) -> DataFrame:
    return trips.select(
        to_calendar_date(PICKUP).alias("day"),
        _trip_hash().alias("hash"),
        *PERIOD_COLUMNS,
    )


def _is_monthly_file(file: SourceFile) -> bool:
    return file.period is not None and "source_file" not in file.columns


def _find_file_error(file: SourceFile) -> str | None:
    has_period = file.period is not None or "source_file" in file.columns
    return file.problem or (
        None
        if has_period
        else "neither its name nor a column source_file gives its month"
    )
