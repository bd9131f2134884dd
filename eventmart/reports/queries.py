"""Entry points that run each report on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.summaries import user_behavior
from eventmart.plans.warehouse import create_scratch_warehouse
from eventmart.reports import (
    funnels,
    journeys,
    retention,
    sales,
    sessions,
    spending,
    traffic,
    user_days,
)
from eventmart.sources.datasets import detail_archive, user_profiles


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views and unique visitors."""
    return traffic.daily_pv_uv(detail_archive(spark, data_dir))


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected crawlers, identified by click rate, with their share of views."""
    return traffic.crawler_detection(detail_archive(spark, data_dir))


def spending_rank(
    spark: SparkSession, data_dir: str, day: str = "2019-10-01"
) -> DataFrame:
    """Write the summary layer, then read only the `day` partition and rank its users by spend."""
    warehouse = create_scratch_warehouse(spark, "dws")
    warehouse.dws.overwrite(user_behavior(detail_archive(spark, data_dir)))
    return spending.spending_rank(warehouse.dws.read([day]), day)


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single user-day with the highest spend."""
    return spending.get_top_spenders(user_behavior(detail_archive(spark, data_dir)))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who purchased on two or more days."""
    return spending.repeat_buyers(detail_archive(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each buyer."""
    return spending.rfm_scores(detail_archive(spark, data_dir))


def purchases_with_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its user's daily totals."""
    detail = detail_archive(spark, data_dir)
    return user_days.purchases_with_day_totals(detail, user_behavior(detail))


def viewers_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's viewers with their spend, if any."""
    return user_days.viewers_with_spend(detail_archive(spark, data_dir))


def buyers_with_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's buyers with their cart activity, if any."""
    return user_days.buyers_with_carts(detail_archive(spark, data_dir))


def carters_versus_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cart users with its buyers."""
    return user_days.carters_versus_buyers(detail_archive(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's event counts and session type."""
    return sessions.session_paths(detail_archive(spark, data_dir))


def daily_session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session depth and duration, with bounce, abandonment and conversion rates."""
    return sessions.daily_session_quality(detail_archive(spark, data_dir))


def session_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that follow each sequence of funnel stages."""
    return sessions.session_path_patterns(detail_archive(spark, data_dir))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits using a 30-minute inactivity timeout."""
    return sessions.inactivity_visits(detail_archive(spark, data_dir))


def user_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its per-user sequence number."""
    return sessions.user_event_sequence(detail_archive(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strictly ordered funnel for events on the same product and session."""
    return funnels.ordered_funnel(detail_archive(spark, data_dir))


def category_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel and sales metrics at every level of the category hierarchy."""
    return funnels.category_funnel_rollup(detail_archive(spark, data_dir))


def segment_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel and sales metrics by region and channel, with subtotals."""
    detail = detail_archive(spark, data_dir)
    profiles = user_profiles(spark, data_dir)
    return funnels.segment_funnel_cube(detail, profiles)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were added to a cart and not purchased since."""
    return journeys.abandoned_carts(detail_archive(spark, data_dir))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest preceding view of the product."""
    return journeys.purchase_last_view(detail_archive(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the time from first view to first purchase."""
    return journeys.time_to_purchase(detail_archive(spark, data_dir))


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cumulative totals as of each active day."""
    return retention.user_running_totals(detail_archive(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates and buyer counts for weekly cohorts."""
    return retention.cohort_retention(detail_archive(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 30-day active user counts."""
    return retention.rolling_active_users(detail_archive(spark, data_dir))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return retention.weekly_user_growth(detail_archive(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days."""
    return retention.activity_streaks(detail_archive(spark, data_dir))


def brand_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and sales by normalized brand and category."""
    return sales.brand_category_sales(detail_archive(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and orders, with the week-over-week revenue ratio."""
    return sales.daily_sales_trend(detail_archive(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each top-level category."""
    return sales.top_products_per_category(detail_archive(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share."""
    return sales.product_abc_classes(detail_archive(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price versions with their validity intervals."""
    return sales.product_price_history(detail_archive(spark, data_dir))
