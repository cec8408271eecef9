"""Lake views exposed through the SQL gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.lake import rollups
from farelake.trips.datasets import TripSource
from farelake.trips.rules import filter_valid_trips
from farelake.trips.schema import PICKUP, PORTUGUESE_NAMES


def build_lake_views(
    lake: TripSource, portuguese: bool = False
) -> dict[str, DataFrame]:
    """Build `trips`, `valid_trips`, `zones` and, if present, `daily_rollup` and `monthly_rollup` from the current files.

    If `portuguese` is set, views and columns are renamed using `PORTUGUESE_NAMES`, and trips also get the pickup
    weekday as `dia_semana`, which numbers Sunday as 0 whereas Spark's `dayofweek` returns 1.
    """
    trips_df = (
        lake.trips().withColumn("dia_semana", F.dayofweek(PICKUP) - 1)
        if portuguese
        else lake.trips()
    )
    views = {
        "trips": trips_df,
        "valid_trips": filter_valid_trips(trips_df),
        "zones": lake.zones(),
    }
    if lake.has(rollups.FOLDER):
        views |= {
            f"{name}_rollup": table.read()
            for name, table in rollups.get_rollups(lake)._asdict().items()
        }
    name_mapping = PORTUGUESE_NAMES if portuguese else {}
    # Spark allows INSERT into a view defined directly over files; adding a projection makes the view read-only.
    return {
        name_mapping.get(name, name): df.select(df.columns).withColumnsRenamed(
            name_mapping
        )
        for name, df in views.items()
    }
