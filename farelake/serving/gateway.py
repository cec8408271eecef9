"""Spark SQL gateway for the `trips`, `valid_trips` and `zones` views, with row-limited JSON results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from http import HTTPStatus
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from farelake import errors
from farelake.serving.statements import is_query, is_read_only
from farelake.serving.views import build_lake_views
from farelake.session import (
    MAX_PARALLEL_CALLS,
    run_in_parallel,
    create_isolated_session,
    time_limit,
)
from farelake.sources.filesystem import FileSystem
from farelake.sources.text import json_records
from farelake.sources.workspace import generate_output_path, create_local_dataframe
from farelake.trips.datasets import TripSource

log = logging.getLogger(__name__)

MAX_ROWS = 10_000
RESPONSE_SCHEMA = (
    "request_id bigint, status int, row_count bigint, truncated boolean, body string"
)

# Buffered responses are flushed when either their count or their total body length reaches its threshold.
RESPONSES_PER_WRITE = 32
CHARACTERS_PER_WRITE = 64 << 20

# Invalid casts always fail and identifiers are case-insensitive, regardless of the cluster's defaults.
_CALLER_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.caseSensitive": "false",
}

_READ_ONLY_MESSAGE = "statements that write are not served"


class _ViewChangedError(Exception):
    """Raised when a statement replaces or drops one of the lake's views."""


class Response(NamedTuple):
    """A statement's result. `body` is a JSON array of records; on failure it is the error message.

    `row_count` and `truncated` are None on failure.
    """

    status: int
    row_count: int | None
    truncated: bool | None
    body: str

    @classmethod
    def failure(cls, status: HTTPStatus, message: str) -> Response:
        return cls(status.value, None, None, message)


class SqlGateway:
    """Runs statements in an isolated session, so that callers' views and settings do not leak into the parent session.

    Statements are cancelled after `timeout` seconds, and writes are rejected. This prevents accidents
    but is not a sandbox: give the application read-only credentials if the callers are not trusted.
    Changes to the lake's views or the enforced settings are reverted, so they cannot affect later requests.
    """

    def __init__(
        self,
        lake: TripSource,
        max_rows: int = MAX_ROWS,
        timeout: float | None = None,
        portuguese: bool = False,
    ):
        self.spark = create_isolated_session(lake.spark, _CALLER_SETTINGS)
        self.lake = type(lake)(self.spark, lake.folder)
        self.max_rows = max_rows
        self.timeout = timeout
        self.portuguese = portuguese
        self.refresh()

    def refresh(self) -> None:
        """Rebuild the views to include months published since they were last registered."""
        self._views = build_lake_views(self.lake, self.portuguese)
        self._register_views()

    def answer(self, sql_text: str | None) -> Response:
        """Execute one statement. Return 200 with up to `max_rows` records, 400 for a client error, or 500 otherwise."""
        if not sql_text or sql_text.isspace():
            return Response.failure(HTTPStatus.BAD_REQUEST, "the request holds no SQL")
        try:
            if not is_read_only(self.spark, sql_text):
                return Response.failure(HTTPStatus.BAD_REQUEST, _READ_ONLY_MESSAGE)
            with self._keeping_views_and_settings(), time_limit(
                self.spark, self.timeout
            ):
                result_df = self.spark.sql(sql_text)
                # Fetch one extra row to detect truncation without a full count.
                rows = (
                    json_records(result_df).take(self.max_rows + 1)
                    if result_df.columns
                    else []
                )
        except _ViewChangedError:
            return Response.failure(HTTPStatus.BAD_REQUEST, _READ_ONLY_MESSAGE)
        except errors.SPARK_ERRORS as error:
            if errors.is_invalid_query(error):
                return Response.failure(
                    HTTPStatus.BAD_REQUEST, errors.format_error_message(error)
                )
            log.exception("statement failed: %s", sql_text)
            return Response.failure(
                HTTPStatus.INTERNAL_SERVER_ERROR, errors.format_error_message(error)
            )
        records = [record for (record,) in rows[: self.max_rows]]
        return Response(
            HTTPStatus.OK.value,
            len(records),
            len(rows) > self.max_rows,
            f"[{','.join(records)}]",
        )

    def answer_file(self, path: str) -> Response:
        """Execute the statement in a UTF-8 text file on any storage that Spark can read."""
        return self.answer(FileSystem(self.spark, path).read_text(path))

    def answer_all(self, requests_df: DataFrame) -> DataFrame:
        """Execute each (`request_id`, `sql_text`) in ID order, since a statement may use a view created by an earlier one."""
        spark = requests_df.sparkSession
        output_dir = generate_output_path(spark, "responses")
        FileSystem(spark, output_dir).make_folder(output_dir)
        requests = (
            requests_df.select("request_id", "sql_text")
            .orderBy("request_id")
            .toLocalIterator()
        )
        for batch in _batch_responses(self._work_off(requests)):
            create_local_dataframe(spark, batch, RESPONSE_SCHEMA).write.mode(
                "append"
            ).parquet(output_dir)
        return spark.read.schema(RESPONSE_SCHEMA).parquet(output_dir)

    def _register_views(self) -> None:
        for name, df in self._views.items():
            df.createOrReplaceTempView(name)

    @contextmanager
    def _keeping_views_and_settings(self) -> Iterator[None]:
        """Reset the enforced settings after the block. If it changed a lake view, restore the views and raise.

        Comparing the views afterwards detects a change regardless of the SQL syntax that caused it.
        """
        catalog = self.spark._jsparkSession.sessionState().catalog()
        original_views = {name: catalog.getRawTempView(name) for name in self._views}
        try:
            yield
        finally:
            for key, value in _CALLER_SETTINGS.items():
                self.spark.conf.set(key, value)
        if not all(
            view.equals(catalog.getRawTempView(name))
            for name, view in original_views.items()
        ):
            self._register_views()
            raise _ViewChangedError

    def _work_off(self, requests: Iterable[Row]) -> Iterator[tuple]:
        """Execute consecutive queries in parallel, since they are independent, and commands one at a time."""
        for is_query_group, group in groupby(
            requests, lambda request: is_query(self.spark, request.sql_text or "")
        ):
            for batch in batched(group, MAX_PARALLEL_CALLS if is_query_group else 1):
                request_ids, sql_texts = zip(*batch)
                for request_id, response in zip(
                    request_ids, run_in_parallel(self.spark, self.answer, sql_texts)
                ):
                    yield (request_id, *response)


def _batch_responses(responses: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch = []
    for response in responses:
        batch.append(response)
        if (
            len(batch) == RESPONSES_PER_WRITE
            or sum(len(body) for *_, body in batch) >= CHARACTERS_PER_WRITE
        ):
            yield batch
            batch = []
    if batch:
        yield batch
