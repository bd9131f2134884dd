"""Conversion funnel reports: by event sequence, by category and by user segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when

from eventmart.functions.events import (
    SESSION_KEY,
    STAGE_COUNTS,
    STAGE_USERS,
    has_session,
    is_cart,
    is_purchase,
    is_view,
    stage_counts,
    stage_users,
    sum_columns,
)
from eventmart.functions.labels import normalize_label
from eventmart.functions.money import from_cents, purchase_cents
from eventmart.functions.rates import conversion_rates
from eventmart.functions.times import date_of

CATEGORY_LEVELS = ("category_l1", "category_l2", "category_l3")


def _select_funnel_and_sales(groups: DataFrame, *keys: str) -> DataFrame:
    sales = from_cents("cents").alias("purchase_amt")
    return groups.select(*keys, *STAGE_USERS, *conversion_rates(), sales)


def _with_zero_row(rows: DataFrame, *zeros: str) -> DataFrame:
    """Add a row with null keys and 0 in the `zeros` columns, so empty input has a grand total."""
    zero_row = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0 AS {name}" for name in zeros)
    )
    return rows.unionByName(zero_row, allowMissingColumns=True)


def ordered_funnel(detail: DataFrame) -> DataFrame:
    """Count session-product pairs reaching view, cart and purchase in order, by first view date."""
    journey_keys = [*SESSION_KEY, "product_id"]
    events = detail.filter(has_session()).dropna(subset=["event_ts", "product_id"])
    event_ts = col("event_ts")
    journeys = (
        events.filter(is_view() | is_purchase())
        .groupBy(*journey_keys)
        .agg(
            F.min(when(is_view(), event_ts)).alias("start_ts"),
            F.max(when(is_purchase(), event_ts)).alias("last_purchase_ts"),
        )
        .filter(col("start_ts").isNotNull())
    )
    # Deduplicate cart events to at most one row per journey per second.
    carts = events.filter(is_cart()).select(*journey_keys, "event_ts").distinct()
    return (
        journeys.join(carts, journey_keys, "left")
        .groupBy(*journey_keys, "start_ts", "last_purchase_ts")
        .agg(F.min(when(event_ts >= col("start_ts"), event_ts)).alias("cart_ts"))
        .groupBy(date_of("start_ts").alias("start_date"))
        .agg(
            count("*").alias("viewed"),
            count("cart_ts").alias("carted"),
            count_if(col("last_purchase_ts") >= col("cart_ts")).alias("bought"),
        )
        .select("*", *conversion_rates("viewed", "carted", "bought"))
    )


def category_funnel_rollup(detail: DataFrame) -> DataFrame:
    """Roll up the funnel and sales over the category hierarchy, with the grand total at depth 0.

    `depth` distinguishes subtotals from null categories in the data. The rollup is done per user,
    so a user active in several subcategories is counted once in their common parent.
    """
    depths = range(len(CATEGORY_LEVELS) + 1)
    grouping_sets = [[*CATEGORY_LEVELS[:depth], "user_id"] for depth in depths]
    depth = sum(1 - grouping(level).cast("int") for level in CATEGORY_LEVELS)
    return (
        detail.groupBy(*CATEGORY_LEVELS, "user_id")
        .agg(*stage_counts(), purchase_cents().alias("cents"))
        .groupingSets(grouping_sets, *CATEGORY_LEVELS, "user_id")
        .agg(depth.alias("depth"), *sum_columns(*STAGE_COUNTS, "cents"))
        .transform(_with_zero_row, "depth", *STAGE_COUNTS, "cents")
        .groupBy("depth", *CATEGORY_LEVELS)
        .agg(*stage_users(), *sum_columns("cents"))
        .transform(_select_funnel_and_sales, "depth", *CATEGORY_LEVELS)
    )


def segment_funnel_cube(detail: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cube the funnel and sales by region and channel. A null marks a rolled-up dimension.

    Events are pre-aggregated to one row per user before the join with profiles. Each user belongs
    to exactly one segment, so the metrics are additive across segments.
    """
    segment_columns = ("region", "channel")
    metric_columns = (*STAGE_USERS, "cents")
    return (
        detail.groupBy("user_id")
        .agg(*stage_counts(), purchase_cents().alias("cents"))
        .join(profiles.select("user_id", *segment_columns), "user_id", "left")
        .groupBy(*segment_columns)
        .agg(*stage_users(), *sum_columns("cents"))
        .withColumns({name: normalize_label(name) for name in segment_columns})
        .cube(*segment_columns)
        .agg(*sum_columns(*metric_columns))
        .transform(_with_zero_row, *metric_columns)
        .groupBy(*segment_columns)
        .agg(*sum_columns(*metric_columns))
        .transform(_select_funnel_and_sales, *segment_columns)
    )
