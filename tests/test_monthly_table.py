"""Tests for publishing monthly partitions, including read consistency at every writer crash point."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from farelake.functions.periods import Period
from farelake.session import create_isolated_session
from farelake.sources.filesystem import FileSystem
from farelake.sources.footers import list_partition_files
from farelake.sources.monthly_table import (
    ROW_GROUP_ROWS,
    MonthlyTable,
    regroup_by_month,
    get_sorting_session,
)
from farelake.sources.workspace import create_local_dataframe
from tests.support import collect_sorted_tuples, get_data_file_mtimes

JANUARY = Period(2024, 1)
FEBRUARY = Period(2024, 2)


class SimulatedCrash(BaseException):
    """Raised to simulate a crash of the writer process."""


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(
        spark, str(tmp_path / "table"), "value bigint", sort_by=["value"]
    )


def make_monthly_df(table, **values_by_month):
    months = {"january": 1, "february": 2}
    rows = [
        (value, 2024, months[month])
        for month, values in values_by_month.items()
        for value in values
    ]
    return regroup_by_month(
        create_local_dataframe(table.spark, rows, "value bigint, year int, month int")
    )


def content(table):
    return collect_sorted_tuples(table.read(), "month", "value")


def inject_crash_on_move(patch, crash_index):
    original_move = FileSystem.move
    call_counter = iter(range(1000))

    def move_or_crash(fs, source, target):
        if next(call_counter) == crash_index:
            raise SimulatedCrash
        original_move(fs, source, target)

    patch.setattr(FileSystem, "move", move_or_crash)


def test_missing_table_reads_as_empty(table):
    assert (table.periods(), content(table), table.read([JANUARY]).count()) == (
        [],
        [],
        0,
    )


def test_replace_overwrites_only_target_partition_and_archives_old_files(table):
    table.replace(make_monthly_df(table, january=[1], february=[2]))
    mtimes_before = get_data_file_mtimes(table.root)
    table.replace(make_monthly_df(table, january=[3, 3]))
    assert content(table) == [(1, 3), (1, 3), (2, 2)]
    assert len(mtimes_before.items() & get_data_file_mtimes(table.root).items()) == 1
    (archived_file,) = Path(table.root).glob("_retired/*/year=2024/month=1/*.parquet")
    assert pq.ParquetFile(archived_file).read()["value"].to_pylist() == [1]


def test_rollback_restores_previous_version_and_is_reversible(table):
    for version in (
        {"january": [1], "february": [9]},
        {"january": [2]},
        {"january": [3]},
    ):
        table.replace(make_monthly_df(table, **version))
    for january_value in (2, 3):
        assert table.roll_back([JANUARY, FEBRUARY]) == [JANUARY]
        assert content(table) == [(1, january_value), (2, 9)]


def test_month_without_rows_is_published_as_empty_partition(table):
    table.replace(make_monthly_df(table, january=[1]))
    table.replace(make_monthly_df(table), [JANUARY])
    assert (table.periods(), content(table)) == ([JANUARY], [])


def test_replace_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="2024-02"):
        table.replace(make_monthly_df(table, january=[1], february=[2]), [JANUARY])
    assert content(table) == []


def test_reads_and_partition_discovery_ignore_orphaned_temp_files(table):
    table.replace(make_monthly_df(table, january=[1]))
    for period in (JANUARY, FEBRUARY):
        Path(table.folder(period)).mkdir(exist_ok=True)
        # Simulate a partial file left by a killed writer.
        Path(table.folder(period), "trips.tmp").write_bytes(b"half a file")
    assert (table.periods(), content(table)) == ([JANUARY], [(1, 1)])
    table.replace(make_monthly_df(table, february=[2]))
    assert content(table) == [(1, 1), (2, 2)]


def test_failed_write_leaves_table_unchanged(table):
    table.replace(make_monthly_df(table, january=[1]))
    with pytest.raises(PySparkException):
        table.replace(
            make_monthly_df(table, january=[2], february=[0]).selectExpr(
                "10 DIV value AS value", "year", "month"
            )
        )
    assert content(table) == [(1, 1)]


@pytest.mark.parametrize("fatal_move", range(6))
def test_replace_and_rollback_are_atomic_at_every_crash_point(
    table, monkeypatch, fatal_move
):
    old_rows = [(1, 1), (2, 1)]
    new_rows = [(1, 2), (1, 2), (2, 2), (2, 2)]
    table.replace(make_monthly_df(table, january=[1], february=[1]))
    steps = [
        (
            lambda: table.replace(
                make_monthly_df(table, january=[2, 2], february=[2, 2])
            ),
            old_rows,
            new_rows,
        ),
        (lambda: table.roll_back([JANUARY, FEBRUARY]), new_rows, old_rows),
    ]
    for write, before, after in steps:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash_on_move(patch, fatal_move)
            write()
        expected = after if fatal_move else before
        assert (
            content(table)
            == collect_sorted_tuples(table.read([JANUARY, FEBRUARY]), "month", "value")
            == expected
        )
        assert (
            table.periods()
            == collect_sorted_tuples(list_partition_files(table), "year", "month")
            == [JANUARY, FEBRUARY]
        )
        (table.recover if fatal_move else write)()
        assert (
            collect_sorted_tuples(pq.read_table(table.root), "month", "value") == after
        )


def test_reader_retries_after_concurrent_replace(table):
    table.replace(make_monthly_df(table, january=[1]))
    pending_writes = [make_monthly_df(table, january=[2])]

    def scan_with_concurrent_replace(base_path, _):
        df = table.spark.read.parquet(base_path)
        if pending_writes:
            table.replace(pending_writes.pop())
        return df

    assert collect_sorted_tuples(
        table.gather(scan_with_concurrent_replace), "value"
    ) == [(2,)]


@pytest.mark.parametrize("fatal_move", range(3))
def test_retrying_interrupted_append_is_idempotent(table, monkeypatch, fatal_move):
    table.append_once(make_monthly_df(table, january=[1]), "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_move(patch, fatal_move)
        table.append_once(make_monthly_df(table, january=[1], february=[2]), "second")
    for _ in range(2):
        table.append_once(make_monthly_df(table, january=[1], february=[2]), "second")
    assert content(table) == [(1, 1), (1, 1), (2, 2)]


def test_row_groups_hold_at_most_two_million_rows(table):
    ids = table.spark.range(ROW_GROUP_ROWS + 5, numPartitions=1)
    df = ids.selectExpr("id AS value", "2024 AS year", "1 AS month")
    table.replace(df)
    (file_name,) = get_data_file_mtimes(table.root)
    footer = pq.read_metadata(f"{table.root}/{file_name}")
    assert [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ] == [ROW_GROUP_ROWS, 5]


def test_skewed_partition_of_identical_rows_is_split_across_tasks(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    )
    table = MonthlyTable(session, str(tmp_path), "value bigint")
    ids = session.range(800_000, numPartitions=8)
    df = ids.selectExpr("7L AS value", "2024 AS year", "if(id < 10, 2, 1) AS month")
    table.replace(regroup_by_month(df))
    assert len(get_data_file_mtimes(table.folder(JANUARY))) > 2
    assert len(get_data_file_mtimes(table.folder(FEBRUARY))) == 1
    assert table.read().count() == 800_000


def test_sorting_session_for_large_scan_inherits_storage_config(spark):
    session = create_isolated_session(spark)
    session.conf.set("fs.example.endpoint", "storage.example")
    assert get_sorting_session(session, 10) is session
    assert (
        get_sorting_session(session, 10**12).conf.get("fs.example.endpoint")
        == "storage.example"
    )
