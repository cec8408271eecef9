"""End-to-end tests for every CLI command, covering arguments, output and exit status."""

import json
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.catalog import discover_queries
from farelake.cli import main
from farelake.cli.arguments import build_parser
from farelake.profiling.folders import LAKE_VIEWS, SOURCE_VIEWS
from tests.support import (
    collect_sorted_tuples,
    make_trip,
    write_month,
    write_zone_lookup,
)

MONTH_RANGE_ARGS = ["--first", "2024-01", "--last", "2024-03"]


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command in the shared session, checks its exit status and returns its output."""

    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr()

    return run_command


@pytest.fixture(scope="module")
def loaded_feed(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    write_zone_lookup(feed_dir / "raw")
    january_trips = [
        make_trip("2024-01-02"),
        make_trip("2024-01-03", trip_distance=50.0),
        make_trip(None),
    ]
    write_month(feed_dir / "raw", "2024-01", january_trips, era="v2")
    write_month(
        feed_dir / "raw", "2024-02", [make_trip("2024-02-02", PULocationID=3)], era="v2"
    )
    assert (
        main(
            ["ingest", str(feed_dir / "raw"), str(feed_dir / "lake"), *MONTH_RANGE_ARGS]
        )
        == 0
    )
    return feed_dir


@pytest.fixture
def feed(loaded_feed, tmp_path):
    """Return a per-test copy of the feed directory, with the source files in `raw` already ingested into `lake`."""
    return shutil.copytree(loaded_feed, tmp_path / "archive" / "city cabs")


def table(captured, *columns):
    """Parse a Spark table from captured stdout and return the selected columns as row tuples."""
    header, *rows = (
        [cell.strip() for cell in line.split("|")]
        for line in captured.out.splitlines()
        if "|" in line
    )
    return [tuple(row[header.index(column)] for column in columns) for row in rows]


def test_ingest_exits_nonzero_on_corrupt_source_file(run, feed):
    # Synthetic corrupt file: a valid source file name, but the contents are not Parquet.
    (feed / "raw" / "yellow_tripdata_2024-03.parquet").write_bytes(b"no footer here")
    for options in ([], ["--dry-run"]):
        captured = run(
            "ingest", feed / "raw", feed / "lake", *MONTH_RANGE_ARGS, *options, status=1
        )
        assert "2 skipped, 1 transform_failed" in captured.out


def test_changed_source_month_is_detected_reloaded_and_rolled_back(run, feed):
    source_dir, lake_dir = feed / "raw", feed / "lake"
    assert "rows_discarded: 1" in run("reconcile", source_dir, lake_dir).out
    write_month(source_dir, "2024-02", [make_trip("2024-02-02")] * 2, era="v2")
    run("reconcile", source_dir, lake_dir, status=1)

    assert (
        "1 ok, 1 skipped, 1 source_missing"
        in run(
            "ingest", source_dir, lake_dir, *MONTH_RANGE_ARGS, "--reload-changed"
        ).out
    )
    run("reconcile", source_dir, lake_dir)
    assert table(run("history", lake_dir), "month", "source_rows") == [
        ("2", "2"),
        ("2", "1"),
        ("1", "3"),
    ]

    assert (
        "2024-02: rolled back"
        in run("roll-back", lake_dir, "2024-01", "2024-02", status=1).out
    )
    assert table(
        run("query", "trips_in_month", lake_dir, "--period", "2024-02"), "trips"
    ) == [("1",)]


@pytest.mark.parametrize("view", SOURCE_VIEWS)
def test_source_profiles(run, loaded_feed, view):
    assert table(run("profile", loaded_feed / "raw", "--view", view))


@pytest.mark.parametrize("view", LAKE_VIEWS)
def test_lake_layouts(run, loaded_feed, view):
    assert table(run("layout", loaded_feed / "lake", "--view", view))


def test_archive_queries_read_inventory_output(run, feed, tmp_path):
    other_source_dir = feed.parent / "year=1999" / "raw"
    write_month(other_source_dir, "2024-01", [make_trip("2024-01-02")])
    # Simulate an empty file and a partial download.
    (other_source_dir / "yellow_tripdata_2024-02.parquet").touch()
    (other_source_dir / "yellow_tripdata_2024-03.part").write_bytes(
        b"still downloading"
    )
    inventory_dir = tmp_path / "inventory"
    run("inventory", feed.parent, inventory_dir)

    assert ("skipped",) not in table(
        run("query", "ingest_backlog", inventory_dir, *MONTH_RANGE_ARGS), "status"
    )
    backlog = run(
        "query",
        "ingest_backlog",
        inventory_dir,
        *MONTH_RANGE_ARGS,
        "--part-prefix",
        "part-"
    )
    assert sorted(table(backlog, "feed", "month", "status")) == [
        ("city cabs", "1", "skipped"),
        ("city cabs", "2", "skipped"),
        ("city cabs", "3", "source_missing"),
        ("year=1999", "1", "pending"),
        ("year=1999", "2", "unreadable"),
        ("year=1999", "3", "source_missing"),
    ]
    counts = table(
        run("query", "footer_count_reconciliation", inventory_dir),
        "feed",
        "month",
        "rows_discarded",
        "verdict",
    )
    assert sorted(counts)[:2] == [
        ("city cabs", "1", "1", "ok"),
        ("city cabs", "2", "0", "ok"),
    ]
    assert (
        table(run("query", "required_column_check", inventory_dir), "complete")
        == [("true",)] * 3
    )


def test_explore_and_sync_commands(run, feed, tmp_path):
    column_stats = table(
        run("explore", feed / "raw", "--periods", "2024-01"), "column_key", "max_number"
    )
    assert ("trip_distance", "50.0") in column_stats
    assert set(table(run("explore", feed / "raw", "--schemas-only"), "change")) == {
        ("first",),
        ("same",),
    }
    for action in ("copied", "kept"):
        assert (
            table(run("sync", feed / "lake", tmp_path / "served"), "action")
            == [(action,)] * 2
        )
    assert table(
        run("query", "trips_by_borough", tmp_path / "served"), "borough", "trips"
    ) == [("North", "2")]


def test_maintenance_commands(run, feed):
    lake_dir = feed / "lake"
    assert table(
        run("compact", lake_dir, "--periods", "2024-01"), "trips", "groups_after"
    ) == [("2", "1")]
    assert table(run("rollup", lake_dir), "change", "count") == [("inserted", "2")]
    changes = table(
        run("reflag", lake_dir, "--max-distance", "30"),
        "old_state",
        "new_state",
        "trips",
    )
    assert ("valid", "suspect", "1") in changes
    assert sorted(table(run("rollup", lake_dir), "change")) == [
        ("unchanged",),
        ("updated",),
    ]


def test_invalid_paths_are_rejected_without_side_effects(run, feed):
    lake_dir = feed / "lake"
    missing_path = feed / "typo"
    report = (lake_dir / "ingest_report.csv").read_text()
    assert "not a stored lake" in run("compact", feed / "raw", status=2).err
    assert "does not exist" in run("ingest", missing_path, lake_dir, status=2).err
    assert (
        "does not exist" in run("sql", lake_dir, "--file", missing_path, status=2).err
    )
    assert "holds neither" in run("query", "trips_by_year", missing_path, status=2).err
    assert (
        "already exists"
        in run(
            "query", "trips_by_year", lake_dir, "--output", feed / "raw", status=2
        ).err
    )
    assert (lake_dir / "ingest_report.csv").read_text() == report


def test_export(run, loaded_feed, tmp_path):
    run("export", loaded_feed / "lake", tmp_path / "export", "--periods", "2024-02")
    lines = [
        line
        for path in (tmp_path / "export").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["zone"] for line in lines] == ["JFK Airport"]


@pytest.mark.parametrize("folder", ["lake", "raw"])
def test_sql_accepts_inline_statement_or_file(run, loaded_feed, tmp_path, folder):
    data_dir = loaded_feed / folder
    sql_file = tmp_path / "months.sql"
    sql_file.write_text(
        "SELECT month, count(*) AS n FROM valid_trips GROUP BY ALL ORDER BY ALL"
    )
    captured = run(
        "sql", data_dir, "-f", sql_file, "--max-rows", "1", "--timeout", "60"
    )
    assert (json.loads(captured.out), "there are more" in captured.err) == (
        [{"month": 1, "n": 2}],
        True,
    )
    assert (
        "status 400"
        in run(
            "sql", data_dir, "--timeout", "60", "SELECT colour FROM trips", status=1
        ).err
    )


def test_stream_reads_ingest_source_directory(run, loaded_feed, tmp_path):
    stream_args = ["stream", loaded_feed / "raw", tmp_path, "--job", "quality"]
    assert table(run(*stream_args, "--pause", "v2"), "month") == []
    assert sorted(table(run(*stream_args), "month", "rows_read", "alert")) == [
        ("1", "3", "true"),
        ("2", "1", "false"),
    ]


def test_quality_monitor_can_use_lake_thresholds(run, loaded_feed, tmp_path):
    run(
        "ingest",
        loaded_feed / "raw",
        tmp_path / "lake",
        *MONTH_RANGE_ARGS,
        "--max-distance",
        "0.001"
    )
    stream_args = [
        "stream",
        loaded_feed / "raw",
        tmp_path / "counters",
        "--job",
        "quality",
        "--limits-of",
        tmp_path / "lake",
    ]
    assert sorted(table(run(*stream_args), "month", "rows_suspect")) == [
        ("1", "2"),
        ("2", "1"),
    ]


def test_query_options_output_and_cache(run, loaded_feed, tmp_path):
    query_args = [
        "query",
        "same_month_across_years",
        loaded_feed / "lake",
        "--month",
        "1",
        "--years",
        "2023",
        "2024",
    ]
    for output in ("computed", "reused"):
        run(*query_args, "--cache", tmp_path / "cache", "--output", tmp_path / output)
        assert collect_sorted_tuples(pq.read_table(tmp_path / output)) == [
            (2024, 2, 26.0, 12.0)
        ]


def test_every_named_query_is_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args(["query", name, "data"]).query is query
        for name, query in discover_queries().items()
    )
    assert parser.parse_args(["--conf", "a.b=c=d", "history", "lake"]).conf == [
        ("a.b", "c=d")
    ]


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == sorted(
        discover_queries()
    )
