"""Streaming aggregates: by user and day, by day, by session, by category and hour, and by region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    sequence,
    struct,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from eventmart import schemas
from eventmart.functions.events import (
    SESSION_KEY,
    STAGE_COUNTS,
    is_purchase,
    session_type,
    stage_counts,
    sum_columns,
)
from eventmart.functions.labels import normalize_label
from eventmart.functions.money import purchase_amt, sum_amount
from eventmart.functions.times import MINUTE, from_epoch_seconds, hour_of, time_slot
from eventmart.operators.joins import join_on
from eventmart.operators.summaries import daily_funnel
from eventmart.plans.late import merge_user_behavior
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.scratch import Scratch
from eventmart.streaming.schedule import MicroBatch, Schedule

_COUNT_COLUMN_TYPES = dict.fromkeys(STAGE_COUNTS, schemas.BIGINT)


def _month_partition(timestamp_col: str) -> Column:
    """Derive a monthly partition column, for tables that grow by only a few rows an hour."""
    return substring(col(timestamp_col).cast("string"), 1, 7).alias("month")


def upsert_user_behavior(
    warehouse: Warehouse, staged: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Clean a stream of staged events and merge each batch into the summary layer exactly once."""

    def merge_batch(batch: MicroBatch) -> None:
        merge_user_behavior(warehouse, batch.rows, batch.id)

    return schedule.start(staged, merge_batch)


class LiveFunnel:
    """Maintains the daily funnel and page views, with exact counts after every batch.

    The summary layer tracks each day's distinct users, so affected days are recomputed from it.
    This job also updates that layer, so run it instead of `upsert_user_behavior`.
    """

    SCHEMA = schemas.columns(schemas.columns(pv=schemas.BIGINT), schemas.ADS)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse.setup("dws")
        self.table = warehouse.add_table("ads", "ads_funnel_live", self.SCHEMA)

    def start(self, staged: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating `table` from a stream of staged events."""
        return schedule.start(staged, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        affected_days = merge_user_behavior(self.warehouse, batch.rows, batch.id)
        page_views = F.sum("view_cnt").alias("pv")
        self.table.overwrite(
            daily_funnel(self.warehouse.dws.read(affected_days), page_views)
        )


class LiveSessions:
    """Maintains each session's event counts, first and last timestamps, and session type.

    Spark's keyed state holds each session's totals and event dates. Sessions are partitioned by
    their first date, so a batch can locate its sessions and read and rewrite only those
    partitions. A session may resume at any time, so state is never evicted. Use the RocksDB state
    store for large workloads.
    """

    SCHEMA = schemas.columns(
        user_id=schemas.BIGINT,
        user_session=schemas.TEXT,
        **_COUNT_COLUMN_TYPES,
        first_ts=schemas.TIMESTAMP,
        last_ts=schemas.TIMESTAMP,
        session_type=schemas.TEXT,
        dt=schemas.TEXT,
    )

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.add_table("dws", "dws_sessions", self.SCHEMA)

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating `table` from a stream of detail events."""
        sessions = events.groupBy(*SESSION_KEY).agg(
            *stage_counts(),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.min("dt").alias("dt"),
            # Wrap dt in a struct because collect_set drops nulls.
            collect_set(struct("dt")).alias("days"),
        )
        updates = sessions.withColumn("session_type", session_type())
        return schedule.start(updates, self._apply, mode="update")

    def _apply(self, batch: MicroBatch) -> None:
        # Rows hold cumulative totals, so the upsert is idempotent. A replayed batch must not be
        # skipped, because Spark only commits state when the batch's rows are computed.
        self.table.recover()
        with Scratch(self.table.spark, "sessions") as scratch:
            updates = scratch.store(batch.rows)
            updated_keys = updates.select(*SESSION_KEY)
            candidate_days = [
                day for (day,) in updates.select(inline("days")).distinct().collect()
            ]
            existing = join_on(
                self.table.read(candidate_days), updated_keys, SESSION_KEY, "semi"
            )
            partitions = existing.select("dt").union(updates.select("dt")).distinct()
            if affected_days := [day for (day,) in partitions.collect()]:
                unchanged = join_on(
                    self.table.read(affected_days), updated_keys, SESSION_KEY, "anti"
                )
                self.table.rewrite(
                    unchanged.unionByName(updates.drop("days")), affected_days
                )


class CategoryTraffic:
    """Maintains sliding-window event counts and sales per top-level category for a dashboard.

    Each batch is pre-aggregated by slide interval. Only these partial aggregates are exploded into
    windows and merged into the table, so no separate state is needed and no late event is dropped.
    """

    KEY = ("window_start", "category_l1", "month")
    SCHEMA = schemas.columns(
        window_start=schemas.TIMESTAMP,
        category_l1=schemas.TEXT,
        **_COUNT_COLUMN_TYPES,
        purchase_amt=schemas.DOUBLE,
        month=schemas.TEXT,
    )

    def __init__(
        self, warehouse: Warehouse, slide_seconds: int = 15 * MINUTE, slides: int = 4
    ):
        """Configure windows that start every `slide_seconds` and span `slides` slide intervals."""
        self.slide_seconds = slide_seconds
        self.slides = slides
        self.table = warehouse.add_table(
            "ads", "ads_category_traffic", self.SCHEMA, "month"
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating `table` from a stream of detail events."""
        return schedule.start(events.dropna(subset="event_ts"), self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        slide_index = col("slide")
        window_totals = (
            batch.rows.groupBy(
                time_slot(self.slide_seconds).alias("slide"), "category_l1"
            )
            .agg(*stage_counts(), purchase_amt())
            .withColumn(
                "slide", explode(sequence(slide_index - (self.slides - 1), slide_index))
            )
            .withColumn(
                "window_start", from_epoch_seconds(slide_index * self.slide_seconds)
            )
            .withColumn("month", _month_partition("window_start"))
        )
        self.table.merge(window_totals.drop("slide"), self._combine, batch.id)

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy(*self.KEY)
        return grouped.agg(*sum_columns(*STAGE_COUNTS), sum_amount())


class RegionSales:
    """Maintains hourly purchase totals by the region in the buyer's profile."""

    KEY = ("hour_start", "region", "month")
    SCHEMA = schemas.columns(
        hour_start=schemas.TIMESTAMP,
        region=schemas.TEXT,
        purchase_cnt=schemas.BIGINT,
        purchase_amt=schemas.DOUBLE,
        month=schemas.TEXT,
    )

    def __init__(self, warehouse: Warehouse, profiles: DataFrame):
        self.regions = profiles.select("user_id", "region")
        self.table = warehouse.add_table(
            "ads", "ads_region_sales", self.SCHEMA, partition_by="month"
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating `table` from a stream of detail events."""
        return schedule.start(
            events.filter(is_purchase()).dropna(subset="event_ts"), self._apply
        )

    def _apply(self, batch: MicroBatch) -> None:
        # Pre-aggregate by buyer and hour so hot keys cannot skew the join with the profiles.
        buyer_sales = (
            batch.rows.groupBy("user_id", hour_of().alias("hour_start"))
            .agg(count("*").alias("purchase_cnt"), purchase_amt())
            .join(self.regions, "user_id", "left")
            .withColumns(
                {
                    "region": normalize_label("region"),
                    "month": _month_partition("hour_start"),
                }
            )
        )
        self.table.merge(self._add_up(buyer_sales), self._combine, batch.id)

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return self._add_up(existing.unionByName(updates))

    def _add_up(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy(*self.KEY).agg(*sum_columns("purchase_cnt"), sum_amount())
