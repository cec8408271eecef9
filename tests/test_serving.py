"""Tests for serving SQL queries over the lake's views."""

import json
import time

import pytest

from farelake.functions.periods import Period
from farelake.lake.rollups import refresh_rollups
from farelake.plans.queries import weekday_hour_heatmap
from farelake.serving.gateway import RESPONSES_PER_WRITE, SqlGateway
from farelake.serving.queries import serve_sql_requests
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import Lake, open_trips
from farelake.trips.schema import PORTUGUESE_NAMES
from tests.support import (
    collect_sorted_tuples,
    make_trip,
    run_stored_sql,
    make_trips_df,
    make_zones_df,
)

TRIPS = [
    make_trip("2024-03-10 02:30:00", passenger_count=0),
    make_trip("2024-03-11 08:00:00.120000", PULocationID=2),
    make_trip("2024-03-12", trip_distance=0.0),
    make_trip("2024-04-01", trip_distance=None),
]


@pytest.fixture
def gateway(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    lake.trip_table.replace(make_trips_df(spark, TRIPS))
    write_atomically(
        make_zones_df(
            spark, [(1, "North", "Praça 灯笼巷", None), (2, "North", "Harbour", "Core")]
        ),
        lake.zone_folder,
    )
    return SqlGateway(lake)


def parse_records(response):
    assert response.status == 200, response.body
    return json.loads(response.body)


def test_valid_trips_view_excludes_suspect_and_null_flag_rows(gateway):
    count_sql = "SELECT (SELECT count(*) FROM TRIPS) AS every, (select count(*) from Valid_Trips) AS valid"
    assert parse_records(gateway.answer(count_sql)) == [{"every": 4, "valid": 2}]


def test_records_preserve_nulls_unicode_and_local_timestamps(gateway):
    response = gateway.answer("""
        -- both valid trips
        SELECT tpep_pickup_datetime AS `when.exactly`, passenger_count, Zone
        FROM valid_trips JOIN zones ON LocationID = pu_location_id ORDER BY 1;
    """)
    assert parse_records(response) == [
        {
            "when.exactly": "2024-03-10 02:30:00",
            "passenger_count": None,
            "Zone": "Praça 灯笼巷",
        },
        {
            "when.exactly": "2024-03-11 08:00:00.120000",
            "passenger_count": 1,
            "Zone": "Harbour",
        },
    ]
    assert "灯笼巷" in response.body


def test_duplicate_column_names_get_unique_suffixes(gateway):
    assert parse_records(gateway.answer("SELECT 1 AS n, 2 AS n, 3 AS n_2")) == [
        {"n": 1, "n_3": 2, "n_2": 3}
    ]


def test_results_over_row_limit_are_truncated_and_flagged(gateway):
    responses = [
        gateway.answer(f"SELECT id FROM range({row_count}) ORDER BY id DESC")
        for row_count in (0, 10_000, 10_001)
    ]
    assert [response[:3] for response in responses] == [
        (200, 0, False),
        (200, 10_000, False),
        (200, 10_000, True),
    ]
    assert [record["id"] for record in parse_records(responses[2])] == list(
        range(10_000, 0, -1)
    )


def test_distinguishes_client_errors_from_server_errors(gateway):
    expected = {
        None: 400,
        " \n": 400,
        "SELECT count(* FROM trips": 400,
        "SELECT * FROM ferries": 400,
        "SELECT colour FROM trips": 400,
        "SELECT no_such_function(1)": 400,
        "SELECT CAST('twelve' AS INT)": 400,
        "SELECT CAST(Zone AS DATE) FROM zones": 400,
        "SELECT sum(CAST(total_amount * 1e12 AS INT)) FROM trips": 400,
        "SELECT raise_error('out of order') FROM trips": 500,
        "SELECT raise_error('[CAST_OVERFLOW]')": 500,
        "SELECT fare_amount / trip_distance FROM trips": 500,
    }
    responses = {statement: gateway.answer(statement) for statement in expected}
    assert {
        statement: response.status for statement, response in responses.items()
    } == expected
    assert all(
        response.body and response[1:3] == (None, None)
        for response in responses.values()
    )
    assert not any("\tat " in response.body for response in responses.values())


def test_views_are_read_only(gateway):
    assert (
        gateway.answer("INSERT OVERWRITE zones VALUES (9, 'a', 'b', 'c')").status == 400
    )
    assert gateway.answer("INSERT INTO trips SELECT * FROM valid_trips").status == 400
    assert (gateway.lake.zones().count(), gateway.lake.trips().count()) == (2, 4)


def test_rejects_write_statements(gateway, tmp_path):
    target = tmp_path / "elsewhere"
    write_statements = [
        f"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        f"/* SELECT */ WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM one",
        f"FROM zones INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT *",
        f"CREATE TABLE copied USING parquet LOCATION '{target}' AS SELECT * FROM zones",
        f"BEGIN INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1; END",
        "EXECUTE IMMEDIATE 'DROP TABLE IF EXISTS anything'",
        "CREATE VIEW lasting AS SELECT 1",
        "DROP VIEW trips",
    ]
    assert {gateway.answer(statement)[::3] for statement in write_statements} == {
        (400, "statements that write are not served")
    }
    assert not target.exists()
    read_statements = [
        "SHOW VIEWS",
        "DESCRIBE trips",
        "EXPLAIN SELECT * FROM zones",
        "FROM zones |> SELECT Zone;",
    ]
    assert all(
        parse_records(gateway.answer(statement)) for statement in read_statements
    )


def test_timeout_cancels_statement_and_next_request_succeeds(gateway):
    gateway.timeout, start_time = 1.0, time.monotonic()
    response = gateway.answer("SELECT max(xxhash64(id)) FROM range(1000000000000)")
    assert (response.status, "time-limit" in response.body) == (500, True)
    assert time.monotonic() - start_time < 30
    gateway.timeout = 60.0
    assert parse_records(gateway.answer("SELECT count(*) AS n FROM trips")) == [
        {"n": 4}
    ]


def test_rollups_are_registered_as_views_once_built(gateway):
    statement = "SELECT sum(trips) AS n FROM daily_rollup UNION ALL SELECT sum(trips) FROM monthly_rollup"
    assert gateway.answer(statement).status == 400
    refresh_rollups(gateway.lake)
    gateway.refresh()
    assert parse_records(gateway.answer(statement)) == [{"n": 2}, {"n": 2}]


def test_queries_work_across_english_and_portuguese_schemas(spark, gateway, tmp_path):
    portuguese_dir = tmp_path / "portuguese"
    gateway.lake.trips().withColumnsRenamed(PORTUGUESE_NAMES).write.partitionBy(
        "ano", "mes"
    ).parquet(f"{portuguese_dir}/trips")
    gateway.lake.zones().write.parquet(f"{portuguese_dir}/zones")
    statement = """
        SELECT mes, dia_semana AS weekday, is_suspeita
        FROM trips_validas JOIN zones ON LocationID = pu_location_id WHERE ano = 2024 ORDER BY ALL
    """
    for lake in (gateway.lake, open_trips(spark, portuguese_dir)):
        response = SqlGateway(lake, portuguese=True).answer(statement)
        assert parse_records(response) == [
            {"mes": 3, "weekday": weekday, "is_suspeita": False} for weekday in (0, 1)
        ]
        assert collect_sorted_tuples(
            weekday_hour_heatmap(spark, lake.folder, Period(2024, 3))
        ) == [(0, 2, 1), (1, 8, 1)]


def test_requests_are_isolated_from_application_session(spark, gateway):
    assert gateway.answer("CREATE TEMPORARY VIEW mine AS SELECT 1") == (
        200,
        0,
        False,
        "[]",
    )
    assert gateway.answer("SET spark.sql.shuffle.partitions = 3").status == 200
    assert not spark.catalog.tableExists("mine")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_allows_safe_statements_without_result_set(gateway):
    statements = [
        "CREATE TEMP VIEW `my view` AS SELECT 1",
        "DROP VIEW `My View`",
        "DROP VIEW IF EXISTS nothing",
        "USE default",
        "USE SCHEMA default",
        "REFRESH TABLE trips",
        "CREATE TEMPORARY FUNCTION doubled(x INT) RETURNS INT RETURN 2 * x",
    ]
    assert [gateway.answer(statement) for statement in statements] == [
        (200, 0, False, "[]")
    ] * len(statements)
    assert parse_records(
        gateway.answer("SELECT doubled(month) AS n FROM trips ORDER BY 1 DESC LIMIT 1")
    ) == [{"n": 8}]
    assert gateway.answer("DROP TEMPORARY FUNCTION doubled").status == 200


def test_permanent_view_cannot_be_dropped(spark, gateway):
    spark.sql("CREATE OR REPLACE VIEW precious AS SELECT 1 AS one")
    assert (
        gateway.answer("DROP VIEW default.precious").status,
        spark.catalog.tableExists("precious"),
    ) == (400, True)


def test_requests_cannot_override_lake_views_or_pinned_settings(gateway):
    for statement in (
        "SET spark.sql.ansi.enabled=false",
        "SET spark.sql.caseSensitive=true",
    ):
        assert gateway.answer(statement).status == 200
    for view in ("trips", "VALID_TRIPS", "IDENTIFIER('zo' || 'nes')"):
        assert (
            gateway.answer(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT 1 x").status
            == 400
        )
    assert gateway.answer("SELECT CAST('twelve' AS INT)").status == 400
    counts = [
        gateway.answer(f"SELECT * FROM {view}").row_count
        for view in ("Trips", "VALID_TRIPS", "zones")
    ]
    assert counts == [4, 2, 2]


def test_refresh_picks_up_new_partitions(spark, gateway):
    gateway.lake.trip_table.replace(make_trips_df(spark, [make_trip("2024-05-01")]))
    gateway.refresh()
    assert parse_records(gateway.answer("SELECT max(month) AS latest FROM trips")) == [
        {"latest": 5}
    ]


def test_executes_statement_from_file(gateway, tmp_path):
    path = tmp_path / "_zone [1].sql"
    path.write_text(
        "SELECT LocationID\nFROM zones WHERE Zone LIKE 'Praça%'\n", encoding="utf-8-sig"
    )
    assert parse_records(gateway.answer_file(str(path))) == [{"LocationID": 1}]


def test_requests_execute_in_id_order(spark, gateway):
    requests = [
        (3, "SELECT * FROM later"),
        (1, "SELECT * FROM later"),
        (2, "CREATE TEMP VIEW later AS SELECT 1"),
    ]
    null_requests = [
        (request_id, None) for request_id in range(4, RESPONSES_PER_WRITE + 4)
    ]
    responses_df = gateway.answer_all(
        create_local_dataframe(
            spark, requests + null_requests, "request_id bigint, sql_text string"
        )
    )
    assert collect_sorted_tuples(responses_df, "request_id", "status", "row_count") == [
        (1, 400, None),
        (2, 200, 0),
        (3, 200, 1),
        *((request_id, 400, None) for request_id, _ in null_requests),
    ]


def test_sample_requests(spark, sample_dir):
    sql_by_id = dict(spark.read.parquet(f"{sample_dir}/sql_requests.parquet").collect())
    responses = {
        row.request_id: row for row in serve_sql_requests(spark, sample_dir).collect()
    }
    assert responses.keys() == sql_by_id.keys()
    invalid_fragments = (
        "count(* FROM",
        "ferry_rides",
        "driver_name",
        "fare_band(",
        "'twelve'",
    )
    rejected_ids = {
        request_id
        for request_id, sql in sql_by_id.items()
        if not sql or any(fragment in sql for fragment in invalid_fragments)
    }
    assert len(rejected_ids) == 7
    assert all(
        row.status == (400 if request_id in rejected_ids else 200)
        for request_id, row in responses.items()
    )
    assert all(
        len(json.loads(row.body)) == row.row_count
        for row in responses.values()
        if row.status == 200
    )
    responses_by_sql = {
        sql_by_id[request_id]: response for request_id, response in responses.items()
    }
    null_flag_count = run_stored_sql("farelake.lake", "build_trip_lake", sample_dir)[
        "is_suspect"
    ].null_count
    assert (
        responses_by_sql[
            "SELECT trip_distance, total_amount FROM trips WHERE is_suspect IS NULL"
        ].row_count
        == null_flag_count
    )
    assert responses_by_sql["SELECT * FROM trips"].truncated
