"""The ready-made queries, and the reports that need only the detail layer, by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from eventmart.estimates import audiences, products, similarity
from eventmart.estimates import queries as estimates
from eventmart.mining import attribution, baskets, browsing, identities
from eventmart.mining import queries as mining
from eventmart.models import queries as models
from eventmart.plans import queries as plans
from eventmart.quality import queries as quality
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
from eventmart.reports import queries as reports
from eventmart.streaming import queries as streaming

# Each takes a session and the folder of its input datasets.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, quality, reports, streaming, estimates, mining, models)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

DETAIL_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        traffic.daily_pv_uv,
        traffic.crawler_detection,
        sessions.session_paths,
        sessions.daily_session_quality,
        sessions.session_path_patterns,
        sessions.inactivity_visits,
        sessions.user_event_sequence,
        funnels.ordered_funnel,
        funnels.category_funnel_rollup,
        user_days.viewers_with_spend,
        user_days.buyers_with_carts,
        user_days.carters_versus_buyers,
        journeys.abandoned_carts,
        journeys.purchase_last_view,
        journeys.time_to_purchase,
        spending.repeat_buyers,
        spending.rfm_scores,
        retention.user_running_totals,
        retention.cohort_retention,
        retention.rolling_active_users,
        retention.weekly_user_growth,
        retention.activity_streaks,
        sales.brand_category_sales,
        sales.daily_sales_trend,
        sales.top_products_per_category,
        sales.product_abc_classes,
        sales.product_price_history,
        audiences.approx_daily_funnel,
        audiences.audience_overlap,
        products.price_quantiles,
        products.hot_products,
        similarity.similar_products,
        baskets.co_purchase_pairs,
        baskets.frequent_baskets,
        browsing.next_viewed_products,
        browsing.product_pagerank,
        browsing.product_communities,
        attribution.category_attribution,
        identities.linked_accounts,
    )
}
