"""Approximate price quantiles and heavy hitters in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    percentile_approx,
    struct,
    when,
)

from eventmart.functions.events import is_view


def price_quantiles(
    detail: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of positive prices per top-level category and event type.

    Each result is an observed price with a relative rank error of at most `rank_error`.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    price_cols = {
        f"p{percentile}": col("prices")[i] for i, percentile in enumerate(percentiles)
    }
    return (
        detail.filter(col("price") > 0)
        .groupBy("category_l1", "event_type")
        .agg(
            count("*").alias("price_cnt"),
            percentile_approx("price", quantiles, int(1 / rank_error)).alias("prices"),
        )
        .withColumns(price_cols)
        .drop("prices")
    )


def hot_products(detail: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the products that account for at least `min_share` of all views.

    The first pass finds candidates with no false negatives, using a fixed number of counters: twice
    the number of products that could qualify. The second pass counts views for each candidate.
    """
    product_id = col("product_id")
    views_df = detail.filter(is_view() & product_id.isNotNull())
    (candidates,) = views_df.freqItems(["product_id"], min_share / 2).first()
    is_candidate = expr(
        f"product_id IN ({', '.join(f'{id_}L' for id_ in candidates) or 'NULL'})"
    )
    counts_df = views_df.groupBy(
        when(is_candidate, product_id).alias("product_id")
    ).agg(count("*").alias("view_estimate"))
    return (
        counts_df.agg(
            collect_list(struct(*counts_df.columns)).alias("counted"),
            F.sum("view_estimate").alias("total_views"),
        )
        .select(inline("counted"), "total_views")
        .filter(
            product_id.isNotNull()
            & (col("view_estimate") / col("total_views") >= min_share)
        )
    )
