"""Load delivered months into the lake. A failed month keeps its existing rows and does not block other months."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import errors
from farelake.functions.periods import Period
from farelake.operators.conform import find_overflow_rows, union_all
from farelake.sources.monthly_table import regroup_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import generate_output_path
from farelake.trips.datasets import Delivery, Lake, filter_by_periods, read_zone_list
from farelake.trips.rules import DEFAULT_LIMITS, IN_FILE_MONTH_SQL, Limits, to_trips
from farelake.trips.schema import TRIP_FIELDS, parse_source_file_period

log = logging.getLogger(__name__)


def load_zone_dimension(lake: Lake, csv_path: str) -> bool:
    """Load the zone CSV into the lake's dimension table. Return False without reading it if the table exists."""
    if lake.has("zones"):
        return False
    write_atomically(read_zone_list(lake.spark, csv_path), lake.zone_folder)
    return True


def load_periods(
    lake: Lake, delivery: Delivery, periods: Sequence[Period]
) -> dict[Period, str]:
    """Overwrite each period with its delivered trips, applying the lake's limits, and return errors by period.

    All periods are loaded in one Spark job. Corruption that is only detected at read time fails the whole
    job, so the periods are then bisected to isolate the bad one. Infrastructure errors are re-raised,
    since they do not indicate a problem with the data.
    """
    if not periods:
        return {}
    try:
        return _load_batch(lake, delivery, periods)
    except errors.SPARK_ERRORS as error:
        if not errors.is_data_error(error):
            raise
        if len(periods) == 1:
            return {periods[0]: errors.format_error_message(error)}
        log.warning(
            "loading %s to %s failed; trying each half on its own",
            periods[0],
            periods[-1],
        )
    mid = len(periods) // 2
    return load_periods(lake, delivery, periods[:mid]) | load_periods(
        lake, delivery, periods[mid:]
    )


def create_lake(delivery: Delivery, limits: Limits = DEFAULT_LIMITS) -> Lake:
    """Load all delivered trips into a new lake in shared storage in a single pass. Any error fails the whole load."""
    lake = Lake(delivery.spark, generate_output_path(delivery.spark, "lake"))
    lake.remember_limits(limits)
    lake.trip_table.replace(
        _ensure_partitioned_by_month(
            delivery, to_trips(delivery.sources_to_load(), limits)
        )
    )
    return lake


def find_overflow_periods(sources: Sequence[DataFrame]) -> dict[Period, str]:
    """Return an error for each period where a row to be loaded has an ID, code or count that overflows int32."""
    overflow_df = union_all(
        find_overflow_rows(df.filter(IN_FILE_MONTH_SQL), TRIP_FIELDS, ["source_file"])
        for df in sources
    )
    file_stats_df = overflow_df.groupBy("source_file").agg(
        F.sort_array(F.collect_set("column_name")), F.count("*")
    )
    return {
        parse_source_file_period(
            source_file
        ): f"{' and '.join(columns)} outside the 32-bit integer range in {count} rows"
        for source_file, columns, count in file_stats_df.collect()
    }


def _load_batch(
    lake: Lake, delivery: Delivery, periods: Sequence[Period]
) -> dict[Period, str]:
    sources = delivery.sources_to_load(periods)
    failures = find_overflow_periods(sources)
    if valid_periods := [period for period in periods if period not in failures]:
        trips_df = to_trips(
            (
                [filter_by_periods(df, valid_periods) for df in sources]
                if failures
                else sources
            ),
            lake.limits(),
        )
        origins = {period: delivery.origin(period) for period in valid_periods}
        lake.trip_table.replace(
            _ensure_partitioned_by_month(delivery, trips_df), valid_periods, origins
        )
    return failures


def _ensure_partitioned_by_month(delivery: Delivery, trips_df: DataFrame) -> DataFrame:
    return trips_df if delivery.split_by_month else regroup_by_month(trips_df)
