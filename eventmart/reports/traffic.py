"""Traffic reports: page views, unique visitors and crawler detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    sequence,
    try_divide,
)

from eventmart.functions.events import is_view
from eventmart.functions.rates import rounded_ratio
from eventmart.functions.times import DAY, epoch_seconds
from eventmart.sources.scratch import materialize


def daily_pv_uv(detail: DataFrame) -> DataFrame:
    """Return daily page views, unique visitors and views per visitor, ordered by date.

    Days with no views are omitted.
    """
    user_views = (
        detail.filter(is_view()).groupBy("dt", "user_id").agg(count("*").alias("views"))
    )
    return (
        user_views.groupBy("dt")
        .agg(F.sum("views").alias("pv"), count("*").alias("uv"))
        .withColumn("pv_per_uv", rounded_ratio("pv", "uv", places=2))
        .orderBy("dt")
    )


def crawler_detection(
    detail: DataFrame, limit: int = 20, span_seconds: int = 60
) -> DataFrame:
    """Flag users with `limit` or more distinct actions in a sliding window of `span_seconds`.

    To limit skew from high-volume crawlers, actions are pre-aggregated per second and the window
    is partitioned by user and time block (one day, or `span_seconds` if longer). Rows at the start
    of a block are replicated into the previous block to cover windows that cross the boundary.
    """
    block_seconds = max(DAY, span_seconds)
    counts_per_second = (
        detail.filter(col("event_ts").isNotNull())
        .select("user_id", "event_ts", "event_type", "product_id")
        .distinct()
        .groupBy("user_id", "event_ts")
        .agg(count("*").alias("actions"), count_if(is_view()).alias("views"))
        .withColumn("second", epoch_seconds())
    )
    event_block = floor(col("second") / block_seconds)
    earliest_block = floor((col("second") - span_seconds + 1) / block_seconds)
    block_window = Window.partitionBy("user_id", "block").orderBy("second")
    sliding_window = block_window.rangeBetween(0, span_seconds - 1)
    user_stats = (
        counts_per_second.withColumn(
            "block", explode(sequence(earliest_block, event_block))
        )
        .withColumn("in_span", F.sum("actions").over(sliding_window))
        .filter(col("block") == event_block)
        .groupBy("user_id")
        .agg(
            F.sum("actions").alias("action_cnt"),
            F.max("in_span").alias("peak_actions"),
            F.sum("views").alias("views"),
        )
        .transform(materialize)
    )
    return user_stats.select(
        "user_id",
        "action_cnt",
        "peak_actions",
        (col("peak_actions") >= limit).alias("is_crawler"),
        try_divide("views", user_stats.agg(F.sum("views")).scalar()).alias(
            "view_share"
        ),
    )
