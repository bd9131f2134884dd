"""Aggregations for the summary layer (DWS, one row per user and day) and daily funnel (ADS).

Both use map-side partial aggregation, so a hot key such as a crawler is reduced to one row per
task and day before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventmart.functions.events import (
    STAGE_COUNTS,
    stage_counts,
    stage_users,
    sum_columns,
)
from eventmart.functions.money import purchase_amt, sum_amount
from eventmart.functions.rates import conversion_rates


def _to_summary_schema(user_days: DataFrame) -> DataFrame:
    count_cols = (col(name).cast("int") for name in STAGE_COUNTS)
    return user_days.select("user_id", *count_cols, "purchase_amt", "dt")


def user_behavior(detail: DataFrame) -> DataFrame:
    """Aggregate views, cart additions, purchases and spend per user and day."""
    return _to_summary_schema(
        detail.groupBy("user_id", "dt").agg(*stage_counts(), purchase_amt())
    )


def add_user_behavior(summary: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two summaries by summing their counts and spend per user and day."""
    grouped = summary.unionByName(more).groupBy("user_id", "dt")
    return _to_summary_schema(grouped.agg(*sum_columns(*STAGE_COUNTS), sum_amount()))


def daily_funnel(summary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute daily user counts for view, cart and purchase, plus the two conversion rates.

    Each stage's users are counted independently, so a rate can exceed 1. `extra_aggs` are
    evaluated over each day's summary rows.
    """
    user_counts = summary.groupBy("dt").agg(*extra_aggs, *stage_users())
    return user_counts.select(*user_counts.columns[1:], *conversion_rates(), "dt")
