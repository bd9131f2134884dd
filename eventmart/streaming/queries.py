"""Entry points that backfill each streaming job to completion from a dataset directory.

The input is processed in several batches, and the result is read from the job's output table.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_date

from eventmart import schemas
from eventmart.functions.events import SESSION_KEY, is_cart, is_purchase
from eventmart.functions.times import DAY, date_of, epoch_seconds
from eventmart.operators.cleaning import event_day
from eventmart.plans.warehouse import create_scratch_warehouse
from eventmart.sources import datasets
from eventmart.sources.landing import create_scratch_landing
from eventmart.sources.scratch import Scratch
from eventmart.streaming import intake, totals
from eventmart.streaming.carts import CartOutcomes
from eventmart.streaming.replay import StreamingJob, replay
from eventmart.streaming.schedule import Schedule


def _replay_staged(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    replay(
        datasets.staging_events(spark, data_dir),
        unix_date(event_day().try_cast("date")),
        job,
    )


def _replay_detail(
    spark: SparkSession, data_dir: str, job: StreamingJob, *columns: str
) -> None:
    events = datasets.detail_archive(spark, data_dir)
    replay(events.select("event_ts", "event_type", *columns), epoch_seconds(), job)


def stream_landing_to_ods(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream the landing CSV files into a raw table and return that table."""
    landing = create_scratch_landing(datasets.landing_lines(spark, data_dir))
    base_dir = Scratch(spark, "intake").folder
    ods_path = (base_dir / "ods_events_raw").path
    schedule = Schedule((base_dir / "progress").path)
    files_per_batch = math.ceil(landing.files().count() / batches)
    query = intake.start_ods_ingestion(
        landing, ods_path, schedule, files_per_batch=files_per_batch
    )
    query.awaitTermination()
    return spark.read.schema(schemas.ODS).parquet(ods_path)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated staged events into the raw layer and return that layer."""
    warehouse = create_scratch_warehouse(spark, "ods")
    _replay_staged(spark, data_dir, partial(intake.drop_repeats, warehouse))
    return warehouse.ods.read()


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late events in arrival order and summarize them by arrival date and route."""
    router = intake.LatenessRouter(spark, Scratch(spark, "routes").folder.path)
    replay(
        datasets.late_events(spark, data_dir),
        epoch_seconds("received_at"),
        router.start,
    )
    grouped = router.read().groupBy(
        date_of("received_at").alias("received_date"), "route"
    )
    return grouped.agg(
        count("*").alias("row_cnt"), F.min("event_ts").alias("oldest_ts")
    )


def stream_user_behavior_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events into the summary layer and return that layer."""
    warehouse = create_scratch_warehouse(spark, "dws")
    _replay_staged(spark, data_dir, partial(totals.upsert_user_behavior, warehouse))
    return warehouse.dws.read()


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events and return daily page views and funnel metrics."""
    funnel = totals.LiveFunnel(create_scratch_warehouse(spark))
    _replay_staged(spark, data_dir, funnel.start)
    return funnel.table.read().select("dt", *funnel.SCHEMA.names[:-1])


def stream_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived events and return each session's event counts and session type."""
    sessions = totals.LiveSessions(create_scratch_warehouse(spark))
    _replay_detail(spark, data_dir, sessions.start, *SESSION_KEY, "dt")
    return sessions.table.read().drop("dt")


def stream_category_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived events and return category metrics over one-hour sliding windows."""
    traffic = totals.CategoryTraffic(create_scratch_warehouse(spark))
    _replay_detail(spark, data_dir, traffic.start, "category_l1", "price")
    return traffic.table.read().drop("month")


def stream_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived events, join them to user profiles and return hourly sales by region."""
    sales = totals.RegionSales(
        create_scratch_warehouse(spark), datasets.user_profiles(spark, data_dir)
    )
    _replay_detail(spark, data_dir, sales.start, "user_id", "price")
    return sales.table.read().drop("month")


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived cart and purchase events and return the outcome of each cart."""
    # Each batch of this backfill spans weeks.
    outcomes = CartOutcomes(create_scratch_warehouse(spark), period_seconds=DAY)

    def start_query(events: DataFrame, schedule: Schedule):
        return outcomes.start(
            events.filter(is_cart()), events.filter(is_purchase()), schedule
        )

    _replay_detail(spark, data_dir, start_query, "user_id", "product_id")
    return outcomes.table.read().drop("period")
