"""A Parquet table partitioned as year=YYYY/month=M, with atomic partition replacement.

Spark writes new partitions to a hidden staging folder, where they can be validated. A single rename to `_incoming`
commits them along with the publication manifest. They are then moved into place one at a time, and until then are
read from their pending location. If a writer crashes at any point, readers see either all old or all new partitions,
and the next writer completes the moves. The manifest then moves to `_published`, the table's commit log.

Replaced partitions are kept under `_retired` so that `roll_back` can restore them; expiring them is left to the
storage retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake import errors
from farelake.functions.periods import PERIOD_COLUMNS, Period, in_periods, month_number
from farelake.operators.conform import union_all
from farelake.session import create_isolated_session
from farelake.sources.filesystem import FileSystem, generate_unique_name
from farelake.sources.workspace import create_local_dataframe

ROW_GROUP_ROWS = 2_000_000
CODEC = "ZSTD"
DATA_FILES = "*.parquet"
PARQUET_OPTIONS = {
    "compression": CODEC.lower(),
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    "maxRecordsPerFile": 16 * ROW_GROUP_ROWS,
}

# Target rows for each task to sort and write: about 600 MB of trips in memory, and most of a row group.
SORT_TASK_ROWS = 1_500_000

# Zero-row marker file for a partition that is published but empty.
EMPTY_MONTH_FILE = "empty.parquet"

# Read up to this many partitions directly by path, to avoid listing the rest of a large table.
_DIRECT_READ_MONTHS = 24

# Enough tasks to write ten years of monthly summary partitions in parallel.
_SUMMARY_TASKS = 120

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_PARTITION_PATH_PATTERN = re.compile(r"/year=(\d+)/month=(\d+)$")
_MANIFEST_FILE = "_publication.json"


class PublicationKind(StrEnum):
    """The operation that published the partitions. Only a load creates a new data version (`edition`)."""

    LOAD = "load"
    COMPACTION = "compaction"
    REFLAG = "reflag"
    ROLLBACK = "rollback"


class LogEntry(NamedTuple):
    """One partition in a `publication`, with its resulting version (`edition`) and that version's load `notes`."""

    publication: str
    kind: PublicationKind
    period: Period
    edition: str | None
    notes: Mapping[str, object]


def regroup_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows by month to avoid writing many small files.

    Adaptive query execution (AQE) splits skewed months and coalesces small ones. Unlike range
    partitioning, this needs no sampling pass and can also split large groups of identical rows.
    """
    return rows.hint("rebalance", *PERIOD_COLUMNS)


def get_sorting_session(spark: SparkSession, rows: int) -> SparkSession:
    """Return a session tuned to scan, sort and write the given number of `rows` without a shuffle.

    Spark sizes input splits by compressed bytes, but trips take over twenty times that space during a sort. The
    session targets one split per `SORT_TASK_ROWS` rows. Input row groups are never split.
    """
    num_splits = math.ceil(rows / SORT_TASK_ROWS)
    if num_splits <= int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return spark
    session = create_isolated_session(
        spark,
        {
            _MIN_PARTITIONS_SETTING: str(num_splits),
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    # Copy non-Spark settings, which hold storage configuration such as credentials.
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def repartition_by_month(summary_df: DataFrame) -> DataFrame:
    """Distribute months across tasks, for summary tables whose partitions are small regardless of input size.

    Write time for these tables depends on per-file round trips rather than row count, and AQE would coalesce
    all the partitions into a single task.
    """
    num_partitions = min(
        summary_df.sparkSession.sparkContext.defaultParallelism, _SUMMARY_TASKS
    )
    return summary_df.repartitionById(num_partitions, month_number())


class MonthlyTable:
    """A month-partitioned table at `root`. `schema` excludes partition columns; each file is sorted by `sort_by`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        sort_by: Sequence[str] = (),
        files: FileSystem | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.sort_by = tuple(sort_by)
        self._files = files or FileSystem(spark, self.root)

    def folder(self, period: Period) -> str:
        return _partition_path(self.root, period)

    def periods(self) -> list[Period]:
        """List the published periods, ignoring partition folders with no data files."""

        def list_periods(pending: Mapping[Period, str]) -> list[Period]:
            existing = self._months_under(self.root)
            populated = (
                period
                for period in existing
                if self._files.matches_any(f"{self.folder(period)}/[^_.]{DATA_FILES}")
            )
            return sorted({*populated, *pending})

        return self._undisturbed(list_periods)

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read the given periods (all by default), including the `year` and `month` partition columns."""
        schema = f"{self.schema}, year int, month int"

        def scan(base_path: str, folders: Sequence[str]) -> DataFrame:
            if not folders:
                return create_local_dataframe(self.spark, [], schema)
            return (
                self.spark.read.schema(schema)
                .options(basePath=base_path, pathGlobFilter=DATA_FILES)
                .parquet(*folders)
            )

        return self.gather(scan, periods)

    def gather(
        self,
        scan: Callable[[str, Sequence[str]], DataFrame],
        periods: Sequence[Period] | None = None,
    ) -> DataFrame:
        """Call `scan(base_path, folders)` for each location with published partitions and union the results.

        `scan` must return `year` and `month` columns and resolve its file list eagerly, as Spark readers do.
        """

        def union_scans(pending: Mapping[Period, str]) -> DataFrame:
            use_direct_read = (
                periods is not None and len(periods) <= _DIRECT_READ_MONTHS
            )
            folders = (
                [self.folder(period) for period in sorted(set(periods))]
                if use_direct_read
                else [self.root]
            )
            existing_df = scan(
                self.root, [folder for folder in folders if self._files.exists(folder)]
            )
            pending_dfs = (
                scan(
                    base_path,
                    [
                        _partition_path(base_path, period)
                        for period in pending
                        if pending[period] == base_path
                    ],
                )
                for base_path in set(pending.values())
            )
            return (
                union_all([existing_df.filter(~in_periods(pending)), *pending_dfs])
                if pending
                else existing_df
            )

        df = self._undisturbed(union_scans)
        return df if periods is None else df.filter(in_periods(periods))

    def log(self) -> list[LogEntry]:
        """Return one entry per publication and partition, oldest first. Data added by other means has no version."""

        def read_manifests(_: Mapping[Period, str]) -> list[dict]:
            paths = [
                file.path
                for file in sorted(
                    self._files.glob(f"{self.root}/_published/*/{_MANIFEST_FILE}")
                )
            ]
            return [json.loads(self._files.read_text(path)) for path in paths] + list(
                filter(None, [self._pending()])
            )

        entries, current_versions, notes = [], {}, {}
        for manifest in self._undisturbed(read_manifests):
            name = manifest["name"]
            kind = PublicationKind(manifest["kind"])
            for period, metadata in _parse_manifest_months(manifest).items():
                if kind is PublicationKind.LOAD:
                    current_versions[period], notes[name, period] = (
                        name,
                        metadata["notes"],
                    )
                elif kind is PublicationKind.ROLLBACK:
                    current_versions[period] = metadata["edition"]
                version = current_versions.get(period)
                entries.append(
                    LogEntry(
                        name, kind, period, version, notes.get((version, period), {})
                    )
                )
        return entries

    @contextmanager
    def stage(self, rows: DataFrame | None = None) -> Iterator[MonthlyTable]:
        """Write rows to a hidden staging table that can be validated and then published.

        Each task sorts its rows and writes one file per month it holds. Pass mixed-month input through
        `regroup_by_month` first, and scan other input with `get_sorting_session`. If `rows` is omitted, the caller
        populates the partition folders.
        """
        columns = StructType.fromDDL(self.schema).names + PERIOD_COLUMNS
        with self._files.staging_folder(self.root) as folder:
            staged = MonthlyTable(
                self.spark, f"{folder}/rows", self.schema, self.sort_by
            )
            if rows is not None:
                sorted_df = self._in_file_order(rows.select(columns))
                sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(
                    PERIOD_COLUMNS
                ).parquet(staged.root)
            yield staged

    def publish(
        self,
        staged: MonthlyTable,
        periods: Sequence[Period] | None = None,
        kind: PublicationKind = PublicationKind.LOAD,
        notes: Mapping[Period, Mapping[str, object]] | None = None,
    ) -> None:
        """Atomically overwrite `periods` with the staged rows. Defaults to all staged periods.

        A period with no staged rows becomes empty. `notes` record the source of each loaded partition in the log.
        """
        staged_periods = set(self._months_under(staged.root))
        target_periods = staged_periods if periods is None else set(periods)
        if unexpected := staged_periods - target_periods:
            raise ValueError(
                f"rows for {min(unexpected)} were staged, but that period is not being replaced"
            )
        for period in target_periods - staged_periods:
            staged._write_empty(period)
        notes = notes or {}
        self._commit(
            staged,
            kind,
            {
                period: {"from": "_incoming", "notes": notes.get(period, {})}
                for period in target_periods
            },
        )

    def replace(
        self,
        rows: DataFrame,
        periods: Sequence[Period] | None = None,
        notes: Mapping[Period, Mapping[str, object]] | None = None,
    ) -> None:
        """Overwrite partitions by staging and publishing `rows`."""
        with self.stage(rows) as staged:
            self.publish(staged, periods, notes=notes)

    def roll_back(self, periods: Sequence[Period]) -> list[Period]:
        """Restore the latest files of each period's previous version, if any, and return the restored periods.

        Intervening compactions and reflags are skipped. The replaced files also move to `_retired`, so a second
        rollback undoes the first.
        """
        self.recover()
        current_versions, rollback_targets = {}, {}
        for entry in self.log():
            if entry.edition != current_versions.get(entry.period):
                rollback_targets[entry.period] = {
                    "from": f"_retired/{entry.publication}",
                    "edition": current_versions.get(entry.period),
                }
            current_versions[entry.period] = entry.edition
        restored = sorted(self._waiting(rollback_targets).keys() & set(periods))
        with self.stage() as staged:
            self._commit(
                staged,
                PublicationKind.ROLLBACK,
                {period: rollback_targets[period] for period in restored},
            )
        return restored

    def append(self, staged: MonthlyTable, idempotency_key: str) -> None:
        """Append the staged rows to their partitions.

        A single rename commits the files under `idempotency_key`, which must be unused. They are then moved into
        their partitions one at a time. If the writer crashes partway, `finish_append` completes the moves.
        """
        self._files.move(staged.root, f"{self.root}/_appends/{idempotency_key}")
        self.finish_append(idempotency_key)

    def finish_append(self, idempotency_key: str) -> bool:
        """Complete the append committed under `idempotency_key`. Return False if there is no such commit."""
        commit_path = f"{self.root}/_appends/{idempotency_key}"
        self.recover()
        for period in self._months_under(commit_path):
            source_path = _partition_path(commit_path, period)
            target_path = self.folder(period)
            if self._files.exists(target_path):
                for file in self._files.glob(f"{source_path}/{DATA_FILES}"):
                    self._files.move(file.path, f"{target_path}/{file.name}")
            else:
                self._files.move(source_path, target_path)
        return self._files.exists(commit_path)

    def append_once(self, rows: DataFrame, idempotency_key: str) -> None:
        """Stage and append `rows`, unless `idempotency_key` has already been committed."""
        if not self.finish_append(idempotency_key):
            with self.stage(rows) as staged:
                self.append(staged, idempotency_key)

    def recover(self) -> None:
        """Complete any unfinished publication by moving its pending partitions into place."""
        if manifest := self._pending():
            existing = set(self._months_under(self.root))
            retired_path = f"{self.root}/_retired/{manifest['name']}"
            for period, base_path in sorted(
                self._waiting(_parse_manifest_months(manifest)).items()
            ):
                if period in existing:
                    self._files.move(
                        self.folder(period), _partition_path(retired_path, period)
                    )
                self._files.move(
                    _partition_path(base_path, period), self.folder(period)
                )
            self._files.move(
                f"{self.root}/_incoming", f"{self.root}/_published/{manifest['name']}"
            )

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        """Sort each task's rows by the partition columns, as the writer requires, and then by `sort_by`.

        Spark's radix sort only supports a single key, and a multi-key sort must fetch the row to compare any key
        after the first. Pre-sorting by the leading column gives the slower sort already ordered input. The row
        ID prevents the optimizer from eliminating the pre-sort as redundant.
        """
        if self.sort_by:
            rows = rows.sortWithinPartitions(self.sort_by[0])
        indexed_df = rows.withColumn("_row", F.monotonically_increasing_id())
        return indexed_df.sortWithinPartitions(
            *PERIOD_COLUMNS, *self.sort_by, "_row"
        ).drop("_row")

    def _commit(
        self,
        staged: MonthlyTable,
        kind: PublicationKind,
        months: Mapping[Period, Mapping],
    ) -> None:
        self.recover()
        if months:
            manifest = {
                "name": generate_unique_name(),
                "kind": kind,
                "months": {str(period): months[period] for period in sorted(months)},
            }
            self._files.write_bytes(
                f"{staged.root}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
            )
            self._files.move(staged.root, f"{self.root}/_incoming")
            self.recover()

    def _pending(self) -> dict | None:
        """Return the manifest of a committed but unfinished publication, if any."""
        path = f"{self.root}/_incoming/{_MANIFEST_FILE}"
        try:
            return json.loads(self._files.read_text(path))
        except (FileNotFoundError, *errors.SPARK_ERRORS):
            if self._files.exists(path):
                return json.loads(self._files.read_text(path))
            return None

    def _waiting(self, months: Mapping[Period, Mapping]) -> dict[Period, str]:
        """Return the source base path of each manifest partition that has not been moved yet."""
        base_paths = {
            period: f"{self.root}/{metadata['from']}"
            for period, metadata in months.items()
        }
        return {
            period: path
            for period, path in base_paths.items()
            if self._files.exists(_partition_path(path, period))
        }

    def _undisturbed[Result](
        self, read_fn: Callable[[Mapping[Period, str]], Result]
    ) -> Result:
        """Call `read_fn` with the pending partitions, retrying if a writer changed the publication state meanwhile."""

        def get_state() -> tuple[dict[Period, str], str | None, int]:
            manifest = self._pending() or {"name": None, "months": {}}
            pending = self._waiting(_parse_manifest_months(manifest))
            return (
                pending,
                manifest["name"],
                self._files.count_matches(f"{self.root}/_published/*"),
            )

        while True:
            initial_state = get_state()
            try:
                result = read_fn(initial_state[0])
                if get_state() == initial_state:
                    return result
            except (FileNotFoundError, *errors.SPARK_ERRORS):
                if get_state() == initial_state:
                    raise

    def _months_under(self, root: str) -> list[Period]:
        matches = (
            _PARTITION_PATH_PATTERN.search(entry.path)
            for entry in self._files.glob(f"{root}/year=*/month=*")
        )
        return sorted(
            Period(int(match[1]), int(match[2])) for match in matches if match
        )

    def _write_empty(self, period: Period) -> None:
        folder = self.folder(period)
        create_local_dataframe(self.spark, [], self.schema).write.options(
            **PARQUET_OPTIONS
        ).parquet(folder)
        (file,) = self._files.glob(f"{folder}/{DATA_FILES}")
        self._files.move(file.path, f"{folder}/{EMPTY_MONTH_FILE}")


def _partition_path(root: str, period: Period) -> str:
    return f"{root}/year={period.year}/month={period.month}"


def _parse_manifest_months(manifest: Mapping) -> dict[Period, Mapping]:
    return {
        Period.parse(period): metadata
        for period, metadata in manifest["months"].items()
    }
