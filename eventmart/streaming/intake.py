"""Streaming ingestion into the raw layer: file loading, deduplication and late-event routing."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from eventmart import schemas
from eventmart.functions.times import DAY, epoch_seconds, parse_event_time
from eventmart.operators.cleaning import Validity, to_raw
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import fold_around, highest
from eventmart.plans.late import append_new_events
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.files import Location
from eventmart.sources.journal import Journal
from eventmart.sources.landing import LandingFolder
from eventmart.sources.records import cast_with_defects, filter_well_formed
from eventmart.sources.scratch import Scratch
from eventmart.streaming.schedule import MicroBatch, Schedule

log = logging.getLogger(__name__)


def start_ods_ingestion(
    landing: LandingFolder,
    ods_path: str,
    schedule: Schedule,
    rules: Validity = Validity(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append well-formed, valid events from new landing files to a raw table partitioned by day.

    Spark's file sink logs the files of each committed batch, and readers of `ods_path` see only
    those files, so retrying an interrupted batch does not produce duplicates.
    """
    records = cast_with_defects(
        landing.stream_records(files_per_batch), landing.dialect
    )
    events = to_raw(filter_well_formed(records), rules)
    return schedule.writer(events).format("parquet").partitionBy("dt").start(ods_path)


def drop_repeats(
    warehouse: Warehouse, staged: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Append valid events to the raw layer, deduplicating within and across batches."""
    raw_events = to_raw(staged, warehouse.validity)
    return schedule.start(
        raw_events, lambda batch: append_new_events(warehouse.ods, batch.rows)
    )


class LatenessRouter:
    """Routes incoming events to `on_time`, `late`, `future` or `unreadable` partitions.

    An event is late if it is more than `allowed_seconds` behind its watermark: the maximum event
    time among events received strictly earlier, ignoring future-dated ones. Spark's built-in
    watermark only advances between batches, which would make routing depend on batch boundaries.
    This watermark is updated on every arrival, and each batch persists its state for the next.

    The stream must deliver events in `received_at` order.
    """

    SCHEMA = schemas.columns(
        schemas.LATE_EVENTS,
        event_ts=schemas.TIMESTAMP,
        route=schemas.TEXT,
        batch=schemas.TEXT,
    )

    def __init__(self, spark: SparkSession, path: str, allowed_seconds: int = DAY):
        self.spark = spark
        self.path = path
        self.allowed_seconds = allowed_seconds
        self.marks = Journal(Location(spark, path) / "_marks")

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start routing a stream of staged events with a `received_at` column."""
        return schedule.start(
            events.withColumn("event_ts", parse_event_time()), self._apply
        )

    def read(self) -> DataFrame:
        """Return all events routed so far, with their `route` and parsed timestamp."""
        Location(self.spark, self.path).make_folder()
        return self.spark.read.schema(self.SCHEMA).parquet(self.path).drop("batch")

    @staticmethod
    def _marks(
        events: DataFrame, previous_state: dict, scratch: Scratch
    ) -> tuple[DataFrame, dict]:
        """Return the watermark (`mark`) per arrival second and the state for the next batch."""
        last_arrival, watermark_before, watermark_after = (
            lit(previous_state.get(key)).cast("long")
            for key in ("last_arrival", "mark_before", "mark_after")
        )
        event_time = col("happened")
        arrival_time = col("arrived")
        valid_event_time = when(event_time <= arrival_time, event_time)
        max_event_times = events.groupBy("arrived").agg(
            F.max(valid_event_time).alias("own")
        )
        watermarks = fold_around(
            max_event_times,
            [],
            floor(arrival_time / DAY),
            ["arrived"],
            before={"mark": highest("own")},
        )
        # Events from the same arrival second may be split across consecutive batches.
        previous_watermark = when(
            arrival_time > last_arrival, watermark_after
        ).otherwise(watermark_before)
        return scratch.store_measured(
            watermarks.withColumn("mark", greatest("mark", previous_watermark)),
            last_arrival=greatest(F.max(arrival_time), last_arrival),
            mark_before=greatest(F.max("mark"), watermark_before),
            mark_after=greatest(F.max("own"), watermark_after),
            out_of_order=bool_or(arrival_time < last_arrival),
        )

    def _route(self) -> Column:
        event_time = col("happened")
        return (
            when(event_time.isNull(), "unreadable")
            .when(event_time > col("arrived"), "future")
            .when(col("mark") - event_time > self.allowed_seconds, "late")
            .otherwise("on_time")
        )

    def _apply(self, batch: MicroBatch) -> None:
        previous_state = (
            self.marks.finished(f"{batch.stream_id}-{batch.number - 1}") or {}
        )
        events = batch.rows.withColumns(
            {
                "happened": epoch_seconds("event_ts"),
                "arrived": epoch_seconds("received_at"),
            }
        )
        with Scratch(self.spark, "marks") as scratch:
            watermarks, state = self._marks(events, previous_state, scratch)
            (
                join_on(events, watermarks, ["arrived"])
                .withColumns({"route": self._route(), "batch": lit(batch.id)})
                .select(*self.SCHEMA.names)
                .write.partitionBy("route", "batch")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path, mode="overwrite")
            )
        if state["out_of_order"]:
            log.warning(
                "batch %s was received out of order; its marks may be too high",
                batch.id,
            )
        if not self.marks.finished(batch.id):
            self.marks.record(batch.id, state)
