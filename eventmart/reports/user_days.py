"""Reports that compare funnel stages per user and day.

Comparing viewers with buyers, or buyers with cart users, is logically an outer self-join of the
detail layer. Both sides share the join key, so conditional aggregation produces the same rows
in a single scan. As in an outer join, metrics for an unmatched side are null rather than 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, try_divide, when

from eventmart.functions.events import (
    STAGE_COUNTS,
    is_cart,
    is_purchase,
    is_view,
    stage_counts,
    sum_columns,
)
from eventmart.functions.money import from_cents, purchase_cents
from eventmart.operators.joins import join_on


def _is_positive(count_col: str) -> Column:
    return col(count_col) > 0


def _null_if_zero(count_col: str) -> Column:
    return when(_is_positive(count_col), col(count_col)).alias(count_col)


def _aggregate_by_product(events: DataFrame) -> DataFrame:
    grouped = events.groupBy("dt", "user_id", "product_id")
    return grouped.agg(*stage_counts(), purchase_cents().alias("cents"))


def purchases_with_day_totals(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each purchase to the user's daily totals and compute its share of that day's spend."""
    purchase_cols = ("user_id", "dt", "event_ts", "product_id", "price")
    purchases = detail.filter(is_purchase()).select(*purchase_cols)
    joined = join_on(
        purchases, summary.filter(_is_positive("purchase_cnt")), ["user_id", "dt"]
    )
    return joined.withColumn("spend_share", try_divide("price", "purchase_amt"))


def viewers_with_spend(detail: DataFrame) -> DataFrame:
    """Return daily view and purchase totals per viewer, including viewers with no purchases."""
    is_viewed = _is_positive("view_cnt") & col("product_id").isNotNull()
    return (
        _aggregate_by_product(detail.filter(is_view() | is_purchase()))
        .groupBy("dt", "user_id")
        .agg(
            count_if(is_viewed).alias("viewed_products"),
            *sum_columns(*STAGE_COUNTS, "cents")
        )
        .filter(_is_positive("view_cnt"))
        .select(
            "dt",
            "user_id",
            "view_cnt",
            "viewed_products",
            _null_if_zero("purchase_cnt"),
            when(_is_positive("purchase_cnt"), from_cents("cents")).alias(
                "purchase_amt"
            ),
        )
    )


def buyers_with_carts(detail: DataFrame) -> DataFrame:
    """Return daily purchase and cart counts per buyer.

    `uncarted_products` counts the products purchased without a cart event on the same day.
    """
    is_uncarted = (
        _is_positive("purchase_cnt")
        & ~_is_positive("cart_cnt")
        & col("product_id").isNotNull()
    )
    return (
        _aggregate_by_product(detail.filter(is_cart() | is_purchase()))
        .groupBy("dt", "user_id")
        .agg(
            count_if(is_uncarted).alias("uncarted_products"),
            *sum_columns(*STAGE_COUNTS)
        )
        .filter(_is_positive("purchase_cnt"))
        .select(
            "dt",
            "user_id",
            "purchase_cnt",
            _null_if_zero("cart_cnt"),
            "uncarted_products",
        )
    )


def carters_versus_buyers(detail: DataFrame) -> DataFrame:
    """Classify each day's cart users and buyers as `cart_only`, `purchase_only` or `both`.

    This shows whether a user counts in the cart-to-purchase rate's denominator, numerator or both.
    """
    side = (
        when(_is_positive("cart_cnt") & _is_positive("purchase_cnt"), "both")
        .when(_is_positive("cart_cnt"), "cart_only")
        .otherwise("purchase_only")
    )
    return (
        detail.filter(is_cart() | is_purchase())
        .groupBy("dt", "user_id")
        .agg(*stage_counts())
        .withColumn("side", side)
        .select(
            "dt",
            "user_id",
            _null_if_zero("cart_cnt"),
            _null_if_zero("purchase_cnt"),
            "side",
        )
    )
