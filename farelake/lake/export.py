"""Export trips as JSON Lines for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.sources.text import read_json_lines, write_json_lines
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.schema import PICKUP

RECORD_SCHEMA = "pickup_time string, zone string, passenger_count int, total_amount double, is_suspect boolean"


def export_trips(
    trips_df: DataFrame, zones_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write trips with their pickup zone names to a new directory and return a DataFrame that reads the export."""
    enriched_df = join_zone_labels(
        trips_df, zones_df, "pu_location_id", how="left", zone="Zone"
    )
    write_json_lines(
        enriched_df.selectExpr(
            f"{PICKUP} AS pickup_time",
            "zone",
            "passenger_count",
            "total_amount",
            "is_suspect",
        ),
        output_dir,
    )
    return read_json_lines(trips_df.sparkSession, output_dir, RECORD_SCHEMA)
