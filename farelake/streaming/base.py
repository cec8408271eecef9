"""Base class for streaming jobs, providing checkpointing, a trigger and a `foreachBatch` sink."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.session import temporarily
from farelake.streaming.landing import Landing


class StreamJob(ABC):
    """A streaming job that reads from `landing` and writes its output and checkpoint to `folder`.

    Recreating the job with the same folders resumes from the checkpoint. Jobs do not set a watermark, because
    files are redelivered months late and their rows must not be dropped.
    """

    output_mode = "append"

    # Spark commits one state store per shuffle partition in every batch. Jobs with little state should override
    # this, since the cluster default is tuned for shuffling trips and may be in the thousands.
    state_partitions: int | None = None

    def __init__(self, landing: Landing, folder: str):
        self.spark = landing.spark
        self.landing = landing
        self.folder = str(folder).rstrip("/")

    @property
    def checkpoint_folder(self) -> str:
        return f"{self.folder}/_checkpoint"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. If omitted, process available files and stop."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # The query copies the session config on start, so a temporary override is enough.
        with temporarily(self.spark, conf_overrides):
            return writer.option("checkpointLocation", self.checkpoint_folder).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()
