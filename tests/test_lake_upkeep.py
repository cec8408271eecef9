"""Tests for layout audits, compaction, reflagging, rollups, the report cache and the JSON export."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.lake import maintenance, queries, rollups
from farelake.lake.cache import ReportCache
from farelake.lake.sync import CopyMismatchError, sync
from farelake.plans.queries import revenue_by_year, trips_by_year, trips_in_month
from farelake.session import create_isolated_session
from farelake.sources.monthly_table import regroup_by_month
from farelake.trips.datasets import Lake
from farelake.trips.rules import Limits
from farelake.trips.schema import PICKUP
from tests.support import (
    assert_same_table,
    collect_sorted_tuples,
    get_data_file_mtimes,
    make_trip,
    count_rows_per_file,
    run_stored_sql,
    make_trips_df,
    collect_tuples,
)

JANUARY = Period(2024, 1)
FEBRUARY = Period(2024, 2)
TRIPS = [
    make_trip(f"2024-{month:02d}-{day:02d}", trip_distance=float(day * month))
    for month in (1, 2)
    for day in range(1, 25)
]


@pytest.fixture
def lake(spark, tmp_path):
    new_lake = Lake(spark, tmp_path / "my lake")
    new_lake.trip_table.replace(regroup_by_month(make_trips_df(spark, TRIPS)))
    return new_lake


@pytest.fixture
def untidy_lake(spark, tmp_path):
    new_lake = Lake(spark, tmp_path)
    descending_df = (
        make_trips_df(spark, TRIPS * 2)
        .repartition(3)
        .sortWithinPartitions("year", "month", F.desc(PICKUP))
    )
    writer = descending_df.write.option("parquet.block.row.count.limit", 5)
    writer.partitionBy("year", "month").parquet(new_lake.trip_table.root)
    return new_lake


def test_layout_audit_matches_row_data(spark, data_dir):
    audit = queries.audit_lake_layout(spark, data_dir).toArrow()
    expected = run_stored_sql("farelake.lake", "month_extents", data_dir)
    assert_same_table(audit.select(expected.column_names), expected)
    assert set(collect_tuples(audit, "stored_columns", "codec")) <= {(16, "ZSTD")}


def test_layout_audit_matches_parquet_footers(untidy_lake):
    partition_dir = Path(untidy_lake.trip_table.folder(JANUARY))
    footers = [pq.read_metadata(path) for path in partition_dir.glob("*.parquet")]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    compressed_bytes = sum(
        group.column(index).total_compressed_size
        for group in row_groups
        for index in range(16)
    )
    # Simulate a partial file left by a killed writer.
    (partition_dir / "trips.tmp").write_bytes(b"half a file")
    audit_df = maintenance.audit_layout(untidy_lake).filter("month = 1")
    assert collect_tuples(
        audit_df,
        "codec",
        "files",
        "row_groups",
        "largest_group_rows",
        "compressed_bytes",
    ) == [("SNAPPY", 3, len(row_groups), 5, compressed_bytes)]


def test_column_storage_sums_to_lake_compressed_size(spark, awkward_dir):
    column_storage = queries.lake_column_storage(spark, awkward_dir).toArrow()
    (lake_bytes,) = (
        queries.audit_lake_layout(spark, awkward_dir)
        .selectExpr("sum(compressed_bytes)")
        .first()
    )
    assert column_storage.num_rows == 16
    assert sum(column_storage["total_bytes"].to_pylist()) == pytest.approx(
        lake_bytes, rel=0.01
    )
    assert sum(column_storage["share_pct"].to_pylist()) == pytest.approx(100)


def test_layout_audit_fails_on_corrupt_file(lake):
    # Simulate a corrupt Parquet file.
    Path(lake.trip_table.folder(JANUARY), "broken.parquet").write_bytes(
        b"not parquet at all"
    )
    with pytest.raises(PySparkException, match="broken.parquet"):
        maintenance.audit_layout(lake).collect()


def test_compaction_sorts_and_merges_without_changing_rows(untidy_lake):
    rows_before = collect_sorted_tuples(untidy_lake.trips())
    assert all(
        row_count > 0
        for (row_count,) in collect_tuples(
            maintenance.audit_sort_order(untidy_lake.trips()), "out_of_order_rows"
        )
    )
    result = maintenance.compact(untidy_lake).toArrow()
    assert collect_sorted_tuples(
        result, "month", "trips", "revenue", "out_of_order_rows", "groups_after"
    ) == [
        (1, 48, 576.0, 0, 1),
        (2, 48, 576.0, 0, 1),
    ]
    assert min(result["groups_before"].to_pylist()) >= 10
    assert collect_sorted_tuples(untidy_lake.trips()) == rows_before


def test_compaction_interrupted_between_batches_preserves_progress(
    untidy_lake, monkeypatch
):
    original_rewrite = maintenance.rewrite

    def interrupt_on_february(table, periods, df):
        if FEBRUARY in periods:
            raise KeyboardInterrupt
        original_rewrite(table, periods, df)

    monkeypatch.setattr("farelake.lake.waves.WAVE_ROWS_PER_CORE", 0)
    monkeypatch.setattr(maintenance, "rewrite", interrupt_on_february)
    with pytest.raises(KeyboardInterrupt):
        maintenance.compact(untidy_lake)
    assert (
        maintenance.find_fragmented_periods(untidy_lake),
        untidy_lake.trips().count(),
    ) == ([FEBRUARY], 96)


def test_only_fragmented_months_are_selected_for_compaction(spark, lake):
    for batch in range(2):
        assert maintenance.find_fragmented_periods(lake) == []
        lake.trip_table.append_once(
            make_trips_df(spark, [make_trip("2024-02-27")]), f"late-{batch}"
        )
    assert maintenance.find_fragmented_periods(lake) == [FEBRUARY]
    maintenance.compact(lake, [FEBRUARY])
    assert maintenance.find_fragmented_periods(lake) == []


def test_compaction_rewrites_only_selected_months(untidy_lake):
    february_mtimes = get_data_file_mtimes(untidy_lake.trip_table.folder(FEBRUARY))
    assert collect_tuples(maintenance.compact(untidy_lake, [JANUARY]), "month") == [
        (1,)
    ]
    assert (
        get_data_file_mtimes(untidy_lake.trip_table.folder(FEBRUARY)) == february_mtimes
    )


@pytest.mark.parametrize(
    "corrupt",
    [
        lambda df: df.filter("trip_distance != 3"),
        lambda df: df.union(df.filter("trip_distance = 3")),
        lambda df: df.withColumn(
            "tip_amount", F.expr("if(trip_distance = 3, 2.01D, tip_amount)")
        ),
        lambda df: df.withColumns(
            {"tip_amount": F.col("tolls_amount"), "tolls_amount": F.col("tip_amount")}
        ),
    ],
    ids=["lost", "added", "changed", "swapped with a null"],
)
def test_rewrite_that_changes_rows_is_not_published(lake, corrupt):
    mtimes_before = get_data_file_mtimes(lake.folder)
    with pytest.raises(maintenance.RewriteMismatchError, match="2024-01"):
        maintenance.rewrite(lake.trip_table, [JANUARY], corrupt(lake.trips([JANUARY])))
    assert get_data_file_mtimes(lake.folder) == mtimes_before


def test_reflag_updates_only_flags_in_affected_months(lake):
    rows_before = collect_sorted_tuples(lake.trips().drop("is_suspect"))
    january_mtimes = get_data_file_mtimes(lake.trip_table.folder(JANUARY))
    changes_df = maintenance.reflag(lake, Limits(max_distance=30))
    assert collect_sorted_tuples(
        changes_df, "month", "old_state", "new_state", "trips"
    ) == [
        (1, "valid", "valid", 24),
        (2, "valid", "suspect", 9),
        (2, "valid", "valid", 15),
    ]
    assert all(
        is_suspect == (miles > 30)
        for miles, is_suspect in collect_tuples(
            lake.trips(), "trip_distance", "is_suspect"
        )
    )
    assert collect_sorted_tuples(lake.trips().drop("is_suspect")) == rows_before
    assert get_data_file_mtimes(lake.trip_table.folder(JANUARY)) == january_mtimes
    assert collect_sorted_tuples(
        maintenance.audit_sort_order(lake.trips()), "out_of_order_rows"
    ) == [(0,), (0,)]


def test_reflag_bounds_rows_per_sort_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "farelake.sources.monthly_table.SORT_TASK_ROWS", 200, raising=False
    )
    large_lake = Lake(spark, tmp_path)
    trip_count = 400 * max(spark.sparkContext.defaultParallelism, 4)
    trips_df = make_trips_df(
        spark,
        [make_trip(f"2024-01-{28 - index % 28:02d}") for index in range(trip_count)],
    ).coalesce(1)
    writer = trips_df.write.option("parquet.block.row.count.limit", 100)
    writer.partitionBy("year", "month").parquet(large_lake.trip_table.root)
    conf_before = spark.conf.getAll
    maintenance.reflag(large_lake, Limits(max_distance=1))
    assert max(count_rows_per_file(large_lake.trip_table.root)) <= 1000
    assert (
        collect_sorted_tuples(large_lake.trips(), "is_suspect")
        == [(True,)] * trip_count
    )
    assert collect_sorted_tuples(
        maintenance.audit_sort_order(large_lake.trips()), "out_of_order_rows"
    ) == [(0,)]
    assert spark.conf.getAll == conf_before


def test_rollup_refresh_applies_lake_changes_and_is_idempotent(spark, lake):
    monthly_rollup = rollups.monthly_table(spark, f"{lake.folder}/rollups/monthly")
    assert collect_sorted_tuples(rollups.refresh_rollups(lake)) == [("inserted", 2)]
    january_mtimes = get_data_file_mtimes(monthly_rollup.folder(JANUARY))

    null_zone_trips = [
        make_trip("2024-02-03", PULocationID=None),
        make_trip("2024-02-04", PULocationID=None),
    ]
    lake.trip_table.replace(make_trips_df(spark, null_zone_trips))
    assert collect_sorted_tuples(rollups.refresh_rollups(lake, [FEBRUARY])) == [
        ("deleted", 1),
        ("inserted", 1),
        ("unchanged", 1),
    ]
    assert collect_sorted_tuples(monthly_rollup.read()) == [
        (None, 2, 24.0, 2024, 2),
        (1, 24, 288.0, 2024, 1),
    ]
    assert get_data_file_mtimes(monthly_rollup.folder(JANUARY)) == january_mtimes

    mtimes_before = get_data_file_mtimes(monthly_rollup.root)
    assert collect_sorted_tuples(rollups.refresh_rollups(lake)) == [("unchanged", 2)]
    assert get_data_file_mtimes(monthly_rollup.root) == mtimes_before


def test_rollups_detect_stale_months_even_after_rollback(spark, lake):
    assert rollups.find_stale_periods(lake) == [JANUARY, FEBRUARY]
    rollups.refresh_rollups(lake)
    daily_rollup = rollups.get_rollups(lake).daily
    january_mtimes = get_data_file_mtimes(daily_rollup.folder(JANUARY))

    def refresh_and_count_trips():
        assert rollups.find_stale_periods(lake) == [FEBRUARY]
        rollups.refresh_rollups(lake)
        assert rollups.find_stale_periods(lake) == []
        return collect_sorted_tuples(
            rollups.reaggregate(daily_rollup.read(), ["month"]), "month", "trips"
        )

    lake.trip_table.replace(make_trips_df(spark, []), [FEBRUARY])
    assert refresh_and_count_trips() == [(1, 24)]
    lake.trip_table.roll_back([FEBRUARY])
    assert refresh_and_count_trips() == [(1, 24), (2, 24)]
    assert get_data_file_mtimes(daily_rollup.folder(JANUARY)) == january_mtimes


def test_cache_hits_across_sessions_and_invalidates_on_data_change(
    spark, lake, tmp_path
):
    def run_cached_query():
        cache = ReportCache(
            Lake(spark.newSession(), lake.folder), str(tmp_path / "cache")
        )
        result = cache.answer_query(revenue_by_year)
        assert all("/cache/" in path for path in result.rows.inputFiles())
        return result.from_cache, result.rows.first().trips

    assert [run_cached_query(), run_cached_query()] == [(False, 48), (True, 48)]
    lake.trip_table.replace(make_trips_df(spark, []), [Period(2024, 3)])
    assert run_cached_query() == (True, 48)
    maintenance.reflag(lake, Limits(max_distance=30))
    assert [run_cached_query(), run_cached_query()] == [(False, 39), (True, 39)]
    lake.trip_table.replace(make_trips_df(spark, []), [JANUARY])
    assert run_cached_query() == (False, 15)


def test_cache_key_includes_query_options(lake, tmp_path):
    cache = ReportCache(lake, str(tmp_path / "cache"))
    results = [
        cache.answer_query(trips_in_month, period=period)
        for period in (JANUARY, Period(2024, 3), JANUARY)
    ]
    outcomes = [(result.from_cache, result.rows.first().trips) for result in results]
    assert outcomes == [(False, 24), (False, 0), (True, 24)]


def test_export_round_trips_with_nulls_and_unescaped_text(spark, data_dir):
    export = queries.export_trips_json(spark, data_dir).toArrow()
    assert_same_table(
        export.drop_columns("record"),
        run_stored_sql("farelake.lake", "exported_members", data_dir),
    )
    for row in export.to_pylist():
        json_line = row.pop("record")
        assert json.loads(json_line) == row
        assert "\\u" not in json_line


def test_compaction_writes_sorted_files_when_month_spans_multiple_tasks(
    spark, tmp_path
):
    session = create_isolated_session(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.files.minPartitionNum": "8",
        },
    )
    offsets_df = make_trips_df(session, TRIPS[:1]).withColumn(
        "second", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    )
    trips_df = offsets_df.withColumn(
        PICKUP, F.expr(f"timestampadd(SECOND, second, {PICKUP})")
    ).drop("second")
    large_lake = Lake(session, tmp_path)
    trips_df.repartition(16).write.partitionBy("year", "month").parquet(
        large_lake.trip_table.root
    )
    (result,) = maintenance.compact(large_lake).collect()
    assert (result.trips, result.revenue, result.out_of_order_rows) == (
        40_000,
        480_000.0,
        0,
    )
    assert 1 < result.groups_after < result.groups_before


def test_yearly_reports_scan_trips_only_for_stale_months(spark, lake):
    def run_reports():
        report_dfs = [
            query(spark, lake.folder)
            for query in (queries.yearly_report_from_rollup, trips_by_year)
        ]
        scanned_partitions = {
            Path(path).parent.name
            for df in report_dfs
            for path in df.inputFiles()
            if "/trips/" in path
        }
        return scanned_partitions, [
            collect_sorted_tuples(df, "year", "trips") for df in report_dfs
        ]

    assert run_reports() == ({"month=1", "month=2"}, [[(2024, 48)]] * 2)
    rollups.refresh_rollups(lake)
    assert run_reports() == (set(), [[(2024, 48)]] * 2)
    lake.trip_table.replace(make_trips_df(spark, [make_trip("2024-02-01")]))
    assert run_reports() == ({"month=2"}, [[(2024, 25)]] * 2)


def test_sync_copies_bytes_skips_unchanged_months_and_rejects_mismatched_copies(
    spark, lake, tmp_path, monkeypatch
):
    def read_file_bytes(data_lake):
        return {
            path: Path(data_lake.folder, path).read_bytes()
            for path in get_data_file_mtimes(Path(data_lake.folder))
        }

    serving_lake = Lake(spark, tmp_path / "served 100%")
    # Simulate a partial file left by a killed writer.
    Path(lake.trip_table.folder(JANUARY), "trips.tmp").write_bytes(b"half a file")
    assert collect_sorted_tuples(sync(lake, serving_lake), "month", "action") == [
        (1, "copied"),
        (2, "copied"),
    ]
    assert read_file_bytes(serving_lake) == read_file_bytes(lake) and not list(
        Path(serving_lake.folder).rglob("*.tmp")
    )

    mtimes_before = get_data_file_mtimes(serving_lake.folder)
    maintenance.reflag(lake, Limits(max_distance=30))
    with monkeypatch.context() as patch, pytest.raises(
        CopyMismatchError, match="month=2"
    ):
        patch.setattr(
            "farelake.lake.sync.copy_files",
            lambda files_df: files_df.withColumn("identical", F.lit(False)),
        )
        sync(lake, serving_lake)
    assert get_data_file_mtimes(serving_lake.folder) == mtimes_before
    assert collect_sorted_tuples(sync(lake, serving_lake), "month", "action") == [
        (1, "kept"),
        (2, "replaced"),
    ]
    assert (
        read_file_bytes(serving_lake) == read_file_bytes(lake)
        and len(
            mtimes_before.items() & get_data_file_mtimes(serving_lake.folder).items()
        )
        == 1
    )
    assert serving_lake.limits() == Limits(max_distance=30)
