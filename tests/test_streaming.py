"""Streaming jobs must produce the same result regardless of file batching, arrival order, interruptions or replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.lake.maintenance import compact, reflag
from farelake.session import create_isolated_session
from farelake.sources.filesystem import FileSystem
from farelake.streaming.feeds import DistinctTrips, LakeIngest
from farelake.streaming.landing import Landing
from farelake.streaming.monitors import (
    AirportRevenue,
    DemandSpells,
    HourlyBoroughDemand,
    QualityCounters,
    ZoneTotals,
)
from farelake.trips.rules import Limits
from farelake.trips.schema import (
    SCHEMA_VERSION_COLUMNS,
    PICKUP,
    format_source_file_name,
)
from tests.support import (
    assert_same_table,
    at,
    collect_sorted_tuples,
    get_data_file_mtimes,
    make_source_table,
    make_trip,
    run_stored_sql,
    write_month,
    write_zone_lookup,
)


def dst_night_timestamp(time_of_day: str):
    """A time in the night in which 02:00 to 03:00 does not exist in the session's time zone."""
    return at(f"2024-03-10 {time_of_day}")


INITIAL_ROWS = [
    make_trip(dst_night_timestamp("01:40")),
    make_trip(dst_night_timestamp("02:40"), total_amount=20.1),
    make_trip(dst_night_timestamp("02:45"), PULocationID=3),
    make_trip(dst_night_timestamp("05:00"), PULocationID=4, VendorID=None),
    make_trip(dst_night_timestamp("05:00"), trip_distance=0.0),
    make_trip("2024-04-01"),
]
LATE_ROWS = [
    make_trip(dst_night_timestamp("02:10"), total_amount=0.2),
    make_trip(dst_night_timestamp("03:10:00.000001"), total_amount=5.0),
    make_trip(dst_night_timestamp("03:10:00.000001"), total_amount=-5.0),
    make_trip(dst_night_timestamp("02:45"), PULocationID=3, VendorID=2),
    make_trip(dst_night_timestamp("05:59:59.999999"), PULocationID=4),
]
NEXT_MONTH_ROWS = [make_trip("2024-04-01", PULocationID=None, cbd_congestion_fee=0.75)]

ALL_TRIPS = [
    (dst_night_timestamp("01:40"), 12.0),
    (dst_night_timestamp("02:10"), 0.2),
    (dst_night_timestamp("02:40"), 20.1),
    (dst_night_timestamp("02:45"), 12.0),
    (dst_night_timestamp("02:45"), 12.0),
    (dst_night_timestamp("03:10:00.000001"), -5.0),
    (dst_night_timestamp("03:10:00.000001"), 5.0),
    (dst_night_timestamp("05:00"), 12.0),
    (dst_night_timestamp("05:00"), 12.0),
    (dst_night_timestamp("05:59:59.999999"), 12.0),
    (at("2024-04-01"), 12.0),
]

EXPECTED_ROWS_BY_JOB = {
    LakeIngest: ALL_TRIPS,
    DistinctTrips: ALL_TRIPS[:3] + ALL_TRIPS[4:],
    QualityCounters: [
        (2024, 3, None, 1, 0, 0, False),
        (2024, 3, 1, 9, 1, 1, True),
        (2024, 3, 2, 1, 0, 0, False),
        (2024, 4, 1, 1, 0, 0, False),
    ],
    HourlyBoroughDemand: [
        (dst_night_timestamp("01:00"), "North", 1, 12.0),
        (dst_night_timestamp("02:00"), "North", 2, 20.3),
        (dst_night_timestamp("02:00"), "South", 2, 24.0),
        (dst_night_timestamp("03:00"), "North", 2, 0.0),
        (dst_night_timestamp("05:00"), None, 2, 24.0),
    ],
    AirportRevenue: [
        (
            dst_night_timestamp(f"02:{minute}"),
            dst_night_timestamp(f"03:{minute}"),
            "JFK Airport",
            2,
            24.0,
        )
        for minute in ("00", "15", "30", "45")
    ],
    ZoneTotals: [
        (
            1,
            5,
            32.3,
            dst_night_timestamp("01:40"),
            dst_night_timestamp("03:10:00.000001"),
            5.0,
        ),
        (3, 2, 24.0, dst_night_timestamp("02:45"), dst_night_timestamp("02:45"), 12.0),
        (
            4,
            2,
            24.0,
            dst_night_timestamp("05:00"),
            dst_night_timestamp("05:59:59.999999"),
            12.0,
        ),
    ],
    DemandSpells: [
        (1, dst_night_timestamp("01:40"), dst_night_timestamp("02:40"), 3, 32.3),
        (
            1,
            dst_night_timestamp("03:10:00.000001"),
            dst_night_timestamp("03:10:00.000001"),
            2,
            0.0,
        ),
        (3, dst_night_timestamp("02:45"), dst_night_timestamp("02:45"), 2, 24.0),
        (4, dst_night_timestamp("05:00"), dst_night_timestamp("05:00"), 1, 12.0),
        (
            4,
            dst_night_timestamp("05:59:59.999999"),
            dst_night_timestamp("05:59:59.999999"),
            1,
            12.0,
        ),
    ],
}

REFERENCE_SQL_BY_JOB = {
    LakeIngest: ("farelake.lake", "build_trip_lake"),
    DistinctTrips: ("farelake.streaming", "stream_distinct_trips"),
    QualityCounters: ("farelake.streaming", "stream_quality_counters"),
    HourlyBoroughDemand: ("farelake.streaming", "stream_hourly_borough_demand"),
    AirportRevenue: ("farelake.streaming", "stream_airport_sliding_revenue"),
    ZoneTotals: ("farelake.streaming", "stream_zone_totals_upsert"),
    DemandSpells: ("farelake.streaming", "stream_zone_demand_spells"),
}

parametrize_jobs = pytest.mark.parametrize(
    "job_type", EXPECTED_ROWS_BY_JOB, ids=lambda job_type: job_type.__name__
)


@pytest.fixture
def landing(tmp_path):
    return write_zone_lookup(tmp_path / "landing").parent


def make_job(job_type, spark, landing, **options):
    return job_type(Landing(spark, landing, **options), landing.parent / "output")


def write_late_rows(directory, month, rows, era):
    """Write late-arriving rows for a month. Unlike a monthly file, these include `source_file` and are append-only."""
    rows_with_source = [
        {"source_file": format_source_file_name(Period.parse(month)), **row}
        for row in rows
    ]
    write_month(
        directory, month, make_source_table(rows_with_source, era, with_source=True)
    )


def outcome(job):
    return (
        collect_sorted_tuples(job.result(), PICKUP, "total_amount")
        if isinstance(job, LakeIngest)
        else collect_sorted_tuples(job.result())
    )


@parametrize_jobs
def test_late_rows_count_exactly_once_after_crash_between_sink_and_checkpoint(
    spark, landing, job_type
):
    class CrashingJob(job_type):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("killed after the batch was stored")

    write_month(landing / "v1", "2024-03", INITIAL_ROWS)
    make_job(job_type, spark, landing).catch_up()
    write_late_rows(landing / "v2", "2024-03", LATE_ROWS, era="v2")
    with pytest.raises(StreamingQueryException, match="killed after"):
        make_job(CrashingJob, spark, landing).catch_up()
    write_month(landing / "v3", "2024-04", NEXT_MONTH_ROWS, era="v3")
    # Simulate a partial download.
    (landing / "v3" / "yellow_tripdata_2024-05.part").write_bytes(b"still downloading")

    job = make_job(job_type, spark, landing)
    job.catch_up()
    assert outcome(job) == EXPECTED_ROWS_BY_JOB[job_type]

    mtimes_before = get_data_file_mtimes(job.folder)
    make_job(job_type, spark, landing).catch_up()
    assert get_data_file_mtimes(job.folder) == mtimes_before


@parametrize_jobs
def test_handles_reverse_arrival_order_with_one_file_per_batch(
    spark, landing, job_type
):
    job = make_job(job_type, spark, landing, files_per_batch=1)
    assert outcome(job) == []
    for index, (month, rows) in enumerate(
        [
            ("2024-04", NEXT_MONTH_ROWS),
            ("2024-03", LATE_ROWS),
            ("2024-03", INITIAL_ROWS),
        ]
    ):
        write_late_rows(landing / "v3" / f"delivery-{index}", month, rows, era="v3")
    job.catch_up()
    assert outcome(job) == EXPECTED_ROWS_BY_JOB[job_type]


@parametrize_jobs
def test_random_split_across_two_runs_matches_batch_result(
    spark, awkward_dir, landing, job_type
):
    pq.write_table(
        pq.read_table(f"{awkward_dir}/zone_lookup.parquet"),
        landing / "zone_lookup.parquet",
    )
    for run in range(2):
        for schema_version in SCHEMA_VERSION_COLUMNS:
            source_table, rng = pq.read_table(
                f"{awkward_dir}/raw_trips_{schema_version}.parquet"
            ), random.Random(schema_version)
            (landing / schema_version).mkdir(exist_ok=True)
            subset = source_table.filter(
                [rng.randrange(2) == run for _ in range(source_table.num_rows)]
            )
            pq.write_table(subset, landing / schema_version / f"run-{run}.parquet")
        job = make_job(job_type, spark, landing)
        job.catch_up()
    assert_same_table(
        job.result(), run_stored_sql(*REFERENCE_SQL_BY_JOB[job_type], awkward_dir)
    )


def test_files_in_landing_root_use_schema_version_for_their_month(spark, landing):
    schema_version_by_month = {
        "2019-01": "v1",
        "2023-01": "v1",
        "2023-02": "v2",
        "2023-10": "v2",
        "2024-12": "v2",
        "2031-01": "v3",
    }
    for month, schema_version in schema_version_by_month.items():
        write_month(
            landing,
            month,
            [make_trip(f"{month}-02", cbd_congestion_fee=0.75)],
            era=schema_version,
        )
    job = make_job(LakeIngest, spark, landing)
    job.catch_up()
    assert collect_sorted_tuples(job.result(), PICKUP, "cbd_congestion_fee") == [
        (at(f"{month}-02"), 0.75 if schema_version == "v3" else None)
        for month, schema_version in schema_version_by_month.items()
    ]


def test_paused_schema_version_defers_new_files_but_replays_uncommitted_batch(
    spark, landing
):
    class CrashingJob(LakeIngest):
        def apply(self, batch_df, batch_id):
            raise RuntimeError("killed before the batch was stored")

    write_month(landing, "2019-01", [make_trip("2019-01-02")])
    with pytest.raises(StreamingQueryException, match="killed before"):
        make_job(CrashingJob, spark, landing).catch_up()
    write_month(landing, "2020-01", [make_trip("2020-01-02")])
    write_month(landing, "2025-01", [make_trip("2025-01-02")], era="v3")

    for paused_versions, expected_years in (
        (["v1"], [2019, 2025]),
        ([], [2019, 2020, 2025]),
    ):
        job = make_job(LakeIngest, spark, landing, paused=paused_versions)
        job.catch_up()
        assert collect_sorted_tuples(job.result(), "year") == [
            (year,) for year in expected_years
        ]


def test_job_sets_state_partition_count_and_preserves_session_config(spark, landing):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "300"})
    write_month(landing, "2024-03", INITIAL_ROWS, era="v2")
    job = make_job(QualityCounters, session, landing)
    job.catch_up()
    assert (
        len(list(Path(job.checkpoint_folder).glob("state/0/[0-9]*")))
        == job.state_partitions
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "300"


def test_running_job_picks_up_files_as_they_arrive(spark, landing):
    job = make_job(ZoneTotals, spark, landing)
    query = job.start(every="100 milliseconds")
    try:
        for index, rows in enumerate([INITIAL_ROWS, LATE_ROWS]):
            write_month(landing.parent / "upload", "2024-03", rows, era="v2")
            (landing / "v2").mkdir(exist_ok=True)
            (landing.parent / "upload").rename(landing / "v2" / f"delivery-{index}")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert outcome(job) == EXPECTED_ROWS_BY_JOB[ZoneTotals]


def test_late_trip_merges_sessions_across_months_and_rewrites_only_its_partition(
    spark, landing
):
    job = make_job(DemandSpells, spark, landing)
    write_month(landing, "2019-12", [make_trip("2019-12-31 23:00")])
    write_month(
        landing, "2020-01", [make_trip("2020-01-01 00:00"), make_trip("2020-01-15")]
    )
    job.catch_up()
    january_mtimes = get_data_file_mtimes(job.table.folder(Period(2020, 1)))
    write_month(landing / "v1", "2019-12", [make_trip("2019-12-31 23:30")])
    job.catch_up()
    assert outcome(job) == [
        (1, at("2019-12-31 23:00"), at("2020-01-01"), 3, 36.0),
        (1, at("2020-01-15"), at("2020-01-15"), 1, 12.0),
    ]
    assert get_data_file_mtimes(job.table.folder(Period(2020, 1))) == january_mtimes


def test_batch_counts_exactly_once_after_crash_between_partition_commits(
    spark, landing, monkeypatch
):
    original_move = FileSystem.move

    def fail_on_february_partition(fs, source, target):
        if target.endswith("month=2"):
            raise OSError("killed between two months")
        original_move(fs, source, target)

    for month in ("2020-01", "2020-02"):
        write_month(landing, month, [make_trip(f"{month}-15")])
    job = make_job(DemandSpells, spark, landing)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed between"
    ):
        patch.setattr(FileSystem, "move", fail_on_february_partition)
        job.catch_up()
    assert collect_sorted_tuples(job.result(), "trips") == [(1,), (1,)]
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "trips") == [(1,), (1,)]


def test_redelivered_file_is_deduplicated(spark, landing):
    job = make_job(DistinctTrips, spark, landing)
    write_month(landing / "v1", "2024-03", INITIAL_ROWS * 3)
    job.catch_up()
    mtimes_before = get_data_file_mtimes(job.lake.trip_table.root)
    write_month(landing / "v1" / "again", "2024-03", INITIAL_ROWS)
    job.catch_up()
    assert (job.result().count(), get_data_file_mtimes(job.lake.trip_table.root)) == (
        5,
        mtimes_before,
    )


def test_streaming_ingest_resumes_after_compaction(spark, landing):
    job = make_job(LakeIngest, spark, landing)
    for schema_version, rows in (("v1", INITIAL_ROWS), ("v2", LATE_ROWS)):
        write_late_rows(landing / schema_version, "2024-03", rows, era=schema_version)
        job.catch_up()
    assert collect_sorted_tuples(
        compact(job.lake), "groups_before", "groups_after"
    ) == [(2, 1)]
    write_month(landing / "v3", "2024-04", NEXT_MONTH_ROWS, era="v3")
    job.catch_up()
    assert outcome(job) == ALL_TRIPS
    assert not list(Path(job.folder).rglob("_spark_metadata"))


@pytest.mark.parametrize("job_type", [LakeIngest, DistinctTrips])
def test_records_errors_for_invalid_files_and_loads_valid_files(
    spark, landing, job_type
):
    write_month(
        landing,
        "2024-01",
        make_source_table([make_trip("2024-01-02")], "v2").drop_columns("total_amount"),
    )
    # Simulate a corrupt file with a valid source file name.
    (landing / "yellow_tripdata_2024-02.parquet").write_bytes(b"no footer here")
    write_month(
        landing, "2024-03", [make_trip("2024-03-02", passenger_count=2**40)], era="v2"
    )
    write_month(landing, "2024-04", [make_trip("2024-04-02")], era="v1")
    job = make_job(job_type, spark, landing)
    job.catch_up()
    missing_column_error, footer_error, overflow_error, schema_version_error = (
        error
        for _, error in collect_sorted_tuples(job.receipts(), "file_path", "error")
    )
    assert (
        "total_amount" in missing_column_error
        and "unreadable footer" in footer_error
        and overflow_error
        and not schema_version_error
    )
    assert outcome(job) == [(at("2024-04-02"), 12.0)]


def test_resent_month_overwrites_partition_and_applies_lake_limits(spark, landing):
    job = make_job(LakeIngest, spark, landing)
    write_month(landing, "2024-01", [make_trip("2024-01-02")], era="v2")
    job.catch_up()
    reflag(job.lake, Limits(max_distance=1))
    for directory, row_count in ((landing, 4), (landing / "v2", 2)):
        write_month(
            directory, "2024-01", [make_trip("2024-01-03")] * row_count, era="v2"
        )
        job.catch_up()
        assert (
            collect_sorted_tuples(job.result(), PICKUP, "is_suspect")
            == [(at("2024-01-03"), True)] * row_count
        )


def test_deduplication_reads_stored_rows_only_on_hash_match(
    spark, landing, monkeypatch
):
    job = make_job(DistinctTrips, spark, landing)
    write_month(landing, "2020-01", [make_trip("2020-01-02")])
    job.catch_up()
    with monkeypatch.context() as patch:
        patch.setattr(job.lake.trip_table, "read", None)
        write_month(
            landing / "v1", "2020-01", [make_trip("2020-01-02", tip_amount=3.0)]
        )
        job.catch_up()
    monkeypatch.setattr(
        "farelake.streaming.feeds._trip_hash", lambda: F.lit(0).cast("bigint")
    )
    for tip in (4.0, 5.0):
        write_month(
            landing / "v1" / str(tip),
            "2020-01",
            [make_trip("2020-01-02", tip_amount=amount) for amount in (4.0, tip)],
        )
        job.catch_up()
    assert collect_sorted_tuples(job.result(), "tip_amount") == [
        (2.0,),
        (3.0,),
        (4.0,),
        (5.0,),
    ]


def test_monitors_exclude_trips_exceeding_limits(spark, tmp_path):
    trips = [
        make_trip(dst_night_timestamp("05:00"), trip_distance=miles)
        for miles in (30.0, 50.0)
    ]
    write_month(tmp_path / "landing", "2024-03", trips, era="v2")
    job = ZoneTotals(
        Landing(spark, tmp_path / "landing", limits=Limits(max_distance=30)),
        tmp_path / "totals",
    )
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "trips") == [(1,)]
