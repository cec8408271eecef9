"""Tests for monthly file ingestion: schema drift, restarts, rebuilds and invalid source files."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.functions.periods import Period
from farelake.lake import maintenance
from farelake.lake.history import read_history
from farelake.lake.ingest import REPORT_FILE, ingest, plan_ingest
from farelake.lake.load import load_zone_dimension, create_lake
from farelake.lake.reconcile import reconcile
from farelake.operators.conform import SchemaMismatch
from farelake.profiling.queries import suspect_trips
from farelake.sources.monthly_table import MonthlyTable
from farelake.trips.datasets import Lake, MonthlyFiles, open_delivery
from farelake.trips.rules import Limits
from farelake.trips.schema import PICKUP
from tests.support import (
    ZONES,
    at,
    collect_sorted_tuples,
    get_data_file_mtimes,
    make_source_table,
    make_trip,
    count_rows_per_file,
    collect_tuples,
    write_month,
    write_zone_lookup,
)

RESULT_COLUMNS = (
    "status",
    "rows_read",
    "rows_written",
    "rows_discarded",
    "rows_suspect",
)
FAILED_RESULT = ("transform_failed", None, None, None, None)


@pytest.fixture
def source(tmp_path):
    return write_zone_lookup(tmp_path / "source files 100%").parent


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "the lake")


def run(lake, source, last="2024-01", first="2024-01", **options):
    return ingest(
        lake.spark,
        str(source),
        lake.folder,
        Period.parse(first),
        Period.parse(last),
        **options,
    ).toArrow()


def with_column(table, name, values):
    return table.set_column(table.column_names.index(name), name, values)


def test_ingest_conforms_drifted_schemas_into_one_table(lake, source):
    v1_table = make_source_table([make_trip("2024-01-02", passenger_count=2.5)])
    int_fee_table = with_column(v1_table, "airport_fee", pa.array([1], pa.int32()))
    write_month(source, "2024-01", int_fee_table)
    write_month(
        source, "2024-02", [make_trip("2024-02-02", airport_fee=1.75)], era="v2"
    )
    write_month(
        source, "2024-03", [make_trip("2024-03-02", cbd_congestion_fee=0.75)], era="v3"
    )
    write_month(
        source,
        "2024-04",
        with_column(
            make_source_table([make_trip("2024-04-02")]), "airport_fee", pa.nulls(1)
        ),
    )
    may_table = make_source_table([make_trip("2024-05-02", passenger_count=0)])
    write_month(
        source,
        "2024-05",
        may_table.rename_columns([name.upper() for name in may_table.column_names]),
    )

    assert (
        collect_tuples(run(lake, source, "2024-05"), *RESULT_COLUMNS)
        == [("ok", 1, 1, 0, 0)] * 5
    )
    assert collect_sorted_tuples(
        lake.trips(), "month", "passenger_count", "airport_fee", "cbd_congestion_fee"
    ) == [
        (1, 2, 1.0, None),
        (2, 1, 1.75, None),
        (3, 1, None, 0.75),
        (4, 1, None, None),
        (5, None, None, None),
    ]
    assert collect_sorted_tuples(lake.zones()) == ZONES
    assert collect_sorted_tuples(
        MonthlyFiles(lake.spark, source).trips()
    ) == collect_sorted_tuples(lake.trips())


def test_null_typed_column_loads_as_null(lake, source):
    write_month(
        source,
        "2024-01",
        with_column(
            make_source_table([make_trip("2024-01-02")]), "airport_fee", pa.nulls(1)
        ),
    )
    assert collect_tuples(run(lake, source), "status") == [("ok",)]
    assert collect_tuples(lake.trips(), "airport_fee") == [(None,)]


def test_utc_timestamps_preserve_wall_clock_time(lake, source):
    table = make_source_table([make_trip("2024-03-10 02:30:00")])
    write_month(
        source,
        "2024-03",
        with_column(table, PICKUP, table[PICKUP].cast(pa.timestamp("us", "UTC"))),
    )
    run(lake, source, "2024-03", "2024-03")
    assert collect_tuples(lake.trips(), PICKUP) == [(at("2024-03-10 02:30:00"),)]


def test_report_counts_discarded_and_suspect_rows_and_is_saved_as_csv(lake, source):
    in_period_trips = [
        make_trip("2024-01-01"),
        make_trip("2024-01-31 23:59:59.999999"),
        make_trip("2024-01-09", trip_distance=0.0),
    ]
    out_of_period_trips = [
        make_trip("2024-02-01"),
        make_trip("2023-12-31 23:59:59.999999"),
        make_trip("2002-01-05"),
        make_trip(None),
    ]
    write_month(source, "2024-01", in_period_trips * 2 + out_of_period_trips)
    # Simulate an incomplete download.
    (source / "yellow_tripdata_2024-02.part").write_bytes(b"unfinished")

    report = run(lake, source, "2024-02")
    assert collect_tuples(report, *RESULT_COLUMNS) == [
        ("ok", 10, 6, 4, 2),
        ("source_missing", None, None, None, None),
    ]
    assert lake.trip_table.periods() == [Period(2024, 1)]
    with open(
        f"{lake.folder}/{REPORT_FILE}", encoding="utf-8", newline=""
    ) as saved_report:
        csv_rows = list(csv.DictReader(saved_report))
    saved_report = [
        (row["month"], row["rows_written"], bool(row["error"])) for row in csv_rows
    ]
    assert saved_report == [("1", "6", False), ("2", "", True)]


def test_ingest_writes_sorted_zstd_files_to_unpadded_partition_paths(lake, source):
    write_month(
        source,
        "2024-01",
        [make_trip(f"2024-01-{day:02d}") for day in (9, 3, 27, 1, 14)],
    )
    run(lake, source)
    (relative_path,) = get_data_file_mtimes(lake.trip_table.root)
    parquet_file = pq.ParquetFile(f"{lake.trip_table.root}/{relative_path}")
    assert relative_path.startswith("year=2024/month=1/")
    assert (
        parquet_file.metadata.num_columns,
        parquet_file.metadata.row_group(0).column(0).compression,
    ) == (16, "ZSTD")
    assert [pickup.day for pickup in parquet_file.read()[PICKUP].to_pylist()] == [
        1,
        3,
        9,
        14,
        27,
    ]


def test_second_run_skips_loaded_months_even_if_source_changed(lake, source):
    write_month(source, "2024-01", [make_trip("2024-01-02")] * 3)
    run(lake, source)
    mtimes_before = get_data_file_mtimes(lake.folder)
    write_month(source, "2024-01", [make_trip("2024-01-02")])
    write_month(source, "2024-02", [make_trip("2024-02-02")])

    assert collect_tuples(run(lake, source, "2024-02"), *RESULT_COLUMNS) == [
        ("skipped", 1, 3, -2, 0),
        ("ok", 1, 1, 0, 0),
    ]
    mtimes_after = get_data_file_mtimes(lake.folder)
    assert mtimes_before.items() < mtimes_after.items()
    assert collect_tuples(run(lake, source, "2024-02"), "status") == [("skipped",)] * 2
    assert get_data_file_mtimes(lake.folder) == mtimes_after


def test_reload_changed_reloads_only_modified_sources(lake, source):
    for month in ("2024-01", "2024-02", "2024-03"):
        write_month(source, month, [make_trip(f"{month}-02")] * 3)
    run(lake, source, "2024-03")
    write_month(source, "2024-02", [make_trip("2024-02-02")])
    write_month(source, "2024-03", [make_trip("2024-03-02", PULocationID=2**40)])

    skipped_result = ("skipped", 3, 3, 0, 0)
    for february_status in ("ok", "skipped"):
        report = run(lake, source, "2024-03", reload_changed=True)
        assert collect_tuples(report, *RESULT_COLUMNS) == [
            skipped_result,
            (february_status, 1, 1, 0, 0),
            FAILED_RESULT,
        ]
    assert collect_sorted_tuples(read_history(lake), "month", "source_rows") == [
        (1, 3),
        (2, 1),
        (2, 3),
        (3, 3),
    ]


def test_plan_ingest_reports_statuses_without_writing(spark, lake, source):
    write_month(source, "2024-01", [make_trip("2024-01-02")])
    run(lake, source)
    write_month(source, "2024-02", [make_trip("2024-02-02")] * 2)
    write_month(
        source,
        "2024-03",
        make_source_table([make_trip("2024-03-02")]).drop_columns("tip_amount"),
    )
    mtimes_before = get_data_file_mtimes(lake.folder)

    plan = plan_ingest(
        spark, str(source), lake.folder, Period(2024, 1), Period(2024, 4)
    ).toArrow()
    assert collect_tuples(plan, "status", "rows_read") == [
        ("skipped", 1),
        ("pending", 2),
        ("transform_failed", None),
        ("source_missing", None),
    ]
    assert collect_tuples(plan, "source_path", "lake_path")[-1] == (
        f"{source}/yellow_tripdata_2024-04.parquet",
        f"{lake.folder}/trips/year=2024/month=4",
    )
    assert get_data_file_mtimes(lake.folder) == mtimes_before


def test_rebuild_overwrites_or_empties_partitions_but_preserves_failed_months(
    lake, source
):
    for month in ("2024-01", "2024-02", "2024-03", "2024-04"):
        write_month(source, month, [make_trip(f"{month}-02", trip_distance=40.0)] * 2)
    run(lake, source, "2024-04")
    mtimes_before = get_data_file_mtimes(lake.trip_table.root)
    write_month(source, "2024-02", [make_trip("2024-01-02")])
    write_month(source, "2024-03", [make_trip("2024-03-02", PULocationID=2**31)])

    report = run(lake, source, "2024-03", rebuild=True, limits=Limits(max_distance=30))
    assert collect_tuples(report, *RESULT_COLUMNS) == [
        ("ok", 2, 2, 0, 2),
        ("ok", 1, 0, 1, 0),
        FAILED_RESULT,
    ]
    assert (
        collect_sorted_tuples(lake.trips(), "month", "is_suspect")
        == [(1, True)] * 2 + [(3, False)] * 2 + [(4, False)] * 2
    )
    unchanged_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if "month=3" in path or "month=4" in path
    }
    assert unchanged_mtimes.items() < get_data_file_mtimes(lake.trip_table.root).items()
    assert collect_tuples(run(lake, source, "2024-02", "2024-02"), *RESULT_COLUMNS) == [
        ("skipped", 1, 0, 1, 0)
    ]


def test_invalid_files_fail_without_affecting_other_months(lake, source):
    def make_table(month, **overrides):
        return make_source_table(
            [
                make_trip(f"2024-{month:02d}-{day:02d}", **overrides)
                for day in range(1, 29)
            ]
        )

    # All corruption below is synthetic.
    write_month(source, "2024-01", make_table(1))
    truncated_file = write_month(source, "2024-02", make_table(2))
    # The following files are intentionally corrupted.
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: truncated_file.stat().st_size // 2]
    )
    write_month(source, "2024-03", make_table(3)).write_bytes(b"")
    write_month(source, "2024-04", make_table(4).drop_columns(["total_amount"]))
    write_month(
        source,
        "2024-05",
        make_table(5).append_column("AIRPORT_FEE", pa.array([0.0] * 28)),
    )
    write_month(source, "2024-06", make_table(6, passenger_count=4294967295.0))
    write_month(source, "2024-07", make_table(7, RatecodeID=float("nan")))
    corrupt_pages_file = write_month(source, "2024-08", make_table(8))
    corrupt_pages_file.write_bytes(
        b"PAR1" + b"\xff" * 600 + corrupt_pages_file.read_bytes()[604:]
    )
    write_month(
        source,
        "2024-09",
        with_column(make_table(9), "fare_amount", pa.array(["ten"] * 28)),
    )
    write_month(
        source,
        "2024-10",
        with_column(make_table(10), "payment_type", pa.array([[1]] * 28)),
    )
    write_month(source, "2024-11", make_table(11).drop_columns(["mta_tax", "VendorID"]))
    write_month(
        source,
        "2024-12",
        [
            make_trip("2024-12-02"),
            make_trip("2001-01-01", passenger_count=4294967295.0),
        ],
    )

    report = run(lake, source, "2024-12")
    assert collect_tuples(report, *RESULT_COLUMNS) == [
        ("ok", 28, 28, 0, 0),
        *[FAILED_RESULT] * 9,
        ("ok", 28, 28, 0, 0),
        ("ok", 2, 1, 1, 0),
    ]
    errors = dict(collect_tuples(report, "month", "error"))
    assert [month for month, error in errors.items() if not error] == [1, 11, 12]
    assert (
        "total_amount" in errors[4]
        and "airport_fee" in errors[5]
        and "passenger_count" in errors[6]
    )
    assert [period.month for period in lake.trip_table.periods()] == [1, 11, 12]


def test_interrupt_before_publish_leaves_no_rows_and_rerun_succeeds(
    lake, source, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    write_month(source, "2024-01", [make_trip("2024-01-02")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyTable, "publish", raise_interrupt)
        run(lake, source)
    assert lake.trips().count() == 0
    assert collect_tuples(run(lake, source), *RESULT_COLUMNS) == [("ok", 1, 1, 0, 0)]


def test_interrupt_between_batches_preserves_published_months(
    lake, source, monkeypatch
):
    original_publish = MonthlyTable.publish

    def interrupt_on_march(table, staged, periods, **options):
        if Period(2024, 3) in periods:
            raise KeyboardInterrupt
        original_publish(table, staged, periods, **options)

    for month in ("2024-01", "2024-02", "2024-03"):
        write_month(
            source,
            month,
            [make_trip(f"{month}-02")] * lake.spark.sparkContext.defaultParallelism,
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("farelake.lake.waves.WAVE_ROWS_PER_CORE", 2)
        patch.setattr(MonthlyTable, "publish", interrupt_on_march)
        run(lake, source, "2024-03")
    assert collect_tuples(
        run(lake, source, "2024-03", reload_changed=True), "status"
    ) == [("skipped",), ("skipped",), ("ok",)]


def test_raw_table_missing_required_column_is_rejected(spark, tmp_path):
    table = make_source_table(
        [make_trip("2024-01-02", source_file="yellow_tripdata_2024-01.parquet")],
        with_source=True,
    )
    pq.write_table(
        table.drop_columns(["tip_amount"]), tmp_path / "raw_trips_v1.parquet"
    )
    with pytest.raises(SchemaMismatch, match="tip_amount"):
        create_lake(open_delivery(spark, str(tmp_path)))


def test_reconciliation_detects_source_and_lake_changes(lake, source):
    trips = [
        make_trip("2024-01-02"),
        make_trip("2024-01-02", total_amount=None),
        make_trip("2024-01-02", total_amount=2e3),
        make_trip(None),
    ]
    write_month(source, "2024-01", trips)
    run(lake, source)

    def get_totals():
        return reconcile(lake, MonthlyFiles(lake.spark, source)).first()

    assert tuple(get_totals()) == (
        1,
        4,
        4,
        3,
        1,
        1,
        1,
        1,
        25.0,
        pytest.approx(100 / 3),
        True,
    )
    write_month(source, "2024-01", trips[:3])
    assert not get_totals().balanced
    write_month(source, "2024-01", trips)
    lake.trip_table.replace(lake.valid_trips())
    assert not get_totals().balanced


def test_zone_dimension_preserves_text_and_loads_only_once(lake, tmp_path):
    zones = [
        (1, " North ", "007", 'say "hi", twice'),
        (2, "N/A", "1.50", "two\nlines\\"),
        (3, None, "2024", "灯笼巷 🚕"),
    ]
    path = tmp_path / "zones.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [("LocationID", "Borough", "Zone", "service_zone"), *zones]
        )

    assert load_zone_dimension(lake, str(path))
    mtimes_before = get_data_file_mtimes(lake.folder)
    assert not load_zone_dimension(lake, str(tmp_path / "absent.csv"))
    assert collect_sorted_tuples(lake.zones()) == zones
    assert get_data_file_mtimes(lake.folder) == mtimes_before


def test_reflag_limits_apply_to_later_loads_audits_and_rollbacks(spark, lake, source):
    for miles in (45.0, 50.0):
        write_month(source, "2024-01", [make_trip("2024-01-02", trip_distance=miles)])
        run(lake, source, rebuild=True)
    maintenance.reflag(lake, Limits(max_distance=30))
    write_month(source, "2024-02", [make_trip("2024-02-02", trip_distance=50.0)])
    run(lake, source, "2024-02")
    maintenance.roll_back(lake, [Period(2024, 1)])
    suspect_rows = collect_sorted_tuples(
        suspect_trips(spark, lake.folder), "month", "trip_distance", "reason"
    )
    assert suspect_rows == [(1, 45.0, "long_distance"), (2, 50.0, "long_distance")]
    lake.remember_limits(Limits())
    assert (
        collect_sorted_tuples(suspect_trips(spark, lake.folder), "reason")
        == [("earlier_limits",)] * 2
    )


def test_rollback_skips_compaction_and_keeps_history_and_report_consistent(
    lake, source
):
    for row_count in (3, 5):
        write_month(source, "2024-01", [make_trip("2024-01-02")] * row_count)
        run(lake, source, rebuild=True)
    maintenance.compact(lake)
    assert (maintenance.roll_back(lake, [Period(2024, 1)]), lake.trips().count()) == (
        [Period(2024, 1)],
        3,
    )
    history = collect_tuples(read_history(lake).orderBy("run"), "kind", "source_rows")
    assert history == [("load", 3), ("load", 5), ("compaction", 5), ("rollback", 3)]
    assert collect_tuples(run(lake, source), *RESULT_COLUMNS) == [
        ("skipped", 3, 3, 0, 0)
    ]
    assert collect_tuples(run(lake, source, reload_changed=True), *RESULT_COLUMNS) == [
        ("ok", 5, 5, 0, 0)
    ]


def test_load_bounds_rows_per_sort_task(spark, lake, source, monkeypatch):
    monkeypatch.setattr(
        "farelake.sources.monthly_table.SORT_TASK_ROWS", 200, raising=False
    )
    trip_count = 400 * max(spark.sparkContext.defaultParallelism, 4)
    trips = [make_trip(f"2024-02-{28 - index % 28:02d}") for index in range(trip_count)]
    write_month(source, "2024-01", [make_trip("2024-01-05")], "v1")
    write_month(source, "2024-02", trips, "v3", row_group_size=100)
    run(lake, source, last="2024-02")
    for loaded_lake in (lake, create_lake(MonthlyFiles(spark, source))):
        row_counts = count_rows_per_file(loaded_lake.trip_table.root)
        assert max(row_counts) <= 1000
        assert sum(row_counts) == trip_count + 1
        assert collect_sorted_tuples(
            maintenance.audit_sort_order(loaded_lake.trips()), "out_of_order_rows"
        ) == [(0,), (0,)]
