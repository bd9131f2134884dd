"""Approximate distinct user counts using theta sketches.

A sketch keeps the 16,384 lowest hashes of a set (at most 128 KB). It is exact below that size and
has a standard error of 0.8% above it. It depends only on the set, so estimates are unaffected by
duplicate rows, row order or merge order. Sketches support both union and intersection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from eventmart import schemas
from eventmart.functions.events import STAGE_USERS, STAGES, is_stage, is_view
from eventmart.functions.rates import conversion_rates
from eventmart.functions.times import date_of
from eventmart.operators.pairs import tiled_pairs
from eventmart.sources.scratch import Scratch

_LG_NOM_ENTRIES = 14

VISITOR_SKETCHES = schemas.columns(
    category_l1=schemas.TEXT,
    pv=schemas.BIGINT,
    visitors=schemas.BINARY,
    dt=schemas.TEXT,
)


def _sketch(user_col: Column | str) -> Column:
    return theta_sketch_agg(user_col, _LG_NOM_ENTRIES)


def approx_daily_funnel(detail: DataFrame) -> DataFrame:
    """Compute the daily funnel with approximate user counts, shuffling sketches, not user ids."""
    user_counts = (
        theta_sketch_estimate(_sketch(when(is_stage(stage), col("user_id")))).alias(
            name
        )
        for stage, name in zip(STAGES, STAGE_USERS)
    )
    daily_df = detail.groupBy("dt").agg(count("*").alias("event_cnt"), *user_counts)
    return daily_df.select("*", *conversion_rates())


def daily_visitor_sketches(detail: DataFrame) -> DataFrame:
    """Compute the view count and a visitor sketch per date and top-level category."""
    return (
        detail.filter(is_view() & col("event_ts").isNotNull())
        .groupBy(date_of().alias("day"), "category_l1")
        .agg(count("*").alias("pv"), _sketch("user_id").alias("visitors"))
        .select("category_l1", "pv", "visitors", col("day").cast("string").alias("dt"))
    )


def visitor_rollup(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into exact views and estimated visitors by day, week and month."""
    day = col("dt").cast("date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    visitor_count = theta_sketch_estimate(theta_union_agg("visitors", _LG_NOM_ENTRIES))
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(
            ["category_l1", "pv", "visitors"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "category_l1")
        .agg(F.sum("pv").alias("pv"), visitor_count.alias("uv"))
    )


def audience_overlap(detail: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of top-level categories.

    Pairing category-level sketches avoids generating category pairs for each user.
    """
    sketches_df, metrics = Scratch(detail.sparkSession, "audiences").store_measured(
        detail.filter(is_view() & (col("category_l1") != ""))
        .groupBy("category_l1")
        .agg(_sketch("user_id").alias("sketch")),
        categories=count("*"),
    )
    categories_df = sketches_df.select(
        "category_l1", lit(metrics["categories"]).alias("categories")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        tiled_pairs(categories_df, [], "category_l1", "categories")
        .join(sketches_df.toDF("a", "sketch_a"), "a")
        .join(sketches_df.toDF("b", "sketch_b"), "b")
        .select(
            col("a").alias("category_a"),
            col("b").alias("category_b"),
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("shared_users"),
        )
    )
