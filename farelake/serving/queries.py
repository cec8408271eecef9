"""Named query for serving SQL requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.lake.load import create_lake
from farelake.serving.gateway import SqlGateway
from farelake.sources.parquet import write_atomically
from farelake.trips.datasets import open_delivery


def serve_sql_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's trips and zones into a lake, and execute each statement in its `sql_requests` table."""
    delivery = open_delivery(spark, data_dir)
    lake = create_lake(delivery)
    write_atomically(delivery.zones(), lake.zone_folder)
    return SqlGateway(lake).answer_all(delivery.table("sql_requests"))
