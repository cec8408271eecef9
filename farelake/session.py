"""Spark session creation, isolation and concurrency helpers. The settings here do not affect job results."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Read once when the application starts.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Applied only if the key is not set in the cluster configuration.
SQL_DEFAULTS = {
    # Large enough for a repartitioned month to fill row groups of two million trips.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

MAX_PARALLEL_CALLS = 8

_CANCEL_INTERVAL_SECONDS = 0.2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` take precedence over them."""
    builder = SparkSession.builder.appName("farelake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the same cluster whose temp views and later config changes do not affect `spark`."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_settings.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items concurrently. Its Spark jobs inherit the caller's job group and scheduler pool."""
    # Without pinned thread mode there are no properties to inherit, and PySpark does not return a decorator.
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        futures = [
            pool.submit(
                inherit_properties(func) if callable(inherit_properties) else func, item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """After `seconds`, cancel the jobs that this thread submits inside the block, including any submitted later."""
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    done_event = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not done_event.wait(wait_seconds):
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        done_event.set()
        sc.removeJobTag(job_tag)
