"""Trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventmart.sources.files import Location


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose `id` is stable across replays and unique across streams."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def id(self) -> str:
        return f"{self.stream_id}-{self.number}"


@dataclass(frozen=True)
class Schedule:
    """A checkpoint location and an optional trigger interval, such as "5 minutes".

    With an interval, the job keeps running. Without one, it processes the available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream: DataFrame, mode: str = "append") -> DataStreamWriter:
        """Return a writer with this trigger and checkpoint, but no sink configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch."""
        metadata_file = Location(stream.sparkSession, self.checkpoint) / "metadata"

        def on_batch(batch_df: DataFrame, batch_number: int) -> None:
            process_batch(
                MicroBatch(batch_df, metadata_file.read_json()["id"], batch_number)
            )

        return self.writer(stream, mode).foreachBatch(on_batch).start()
