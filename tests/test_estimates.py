"""Test approximate queries against exact results."""

from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.estimates import audiences, queries, similarity
from eventmart.functions.events import STAGES
from eventmart.sources.scratch import Scratch
from tests import brute_force
from tests.brute_force import group_by_key, filter_views


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(
        count, abs=max(2, 0.05 * (scale or count)) if count or scale else 0
    )


def test_daily_funnel(spark, awkward_dir, awkward_events):
    users_by_day_stage = group_by_key(
        ((e.dt, e.event_type), e.user_id) for e in awkward_events
    )
    rows = queries.approx_daily_funnel(spark, awkward_dir).collect()
    assert {row.dt: row.event_cnt for row in rows} == Counter(
        e.dt for e in awkward_events
    )
    for row in rows:
        for stage in STAGES:
            assert row[f"{stage}_users"] == approx_count(
                len(set(users_by_day_stage[row.dt, stage]))
            )


def test_high_cardinality_estimate_is_accurate_and_order_independent(spark):
    events_df = spark.range(300_000, numPartitions=3).selectExpr(
        "id AS user_id", "'view' AS event_type", "'2024-03-01' AS dt"
    )
    estimate = audiences.approx_daily_funnel(events_df).first().view_users
    assert estimate == pytest.approx(300_000, rel=0.03)
    reordered_df = events_df.union(events_df).repartition(7, F.hash("user_id"))
    assert audiences.approx_daily_funnel(reordered_df).first().view_users == estimate


def test_visitor_rollup(spark, awkward_dir, awkward_events):
    def get_period_starts(day):
        return {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }

    visits = group_by_key(
        ((*period, e.category_l1), e.user_id)
        for e in filter_views(awkward_events)
        if e.event_ts
        for period in get_period_starts(e.event_ts.date()).items()
    )
    rows = queries.approx_visitor_rollup(spark, awkward_dir).collect()
    expected = {
        key: (len(users), approx_count(len(set(users))))
        for key, users in visits.items()
    }
    assert {row[:3]: row[3:] for row in rows} == expected


def test_audience_overlap(spark, awkward_dir, awkward_events):
    viewers = sorted(
        brute_force.get_viewers_by_key(awkward_events, "category_l1").items()
    )
    expected = {
        (a, b): (
            approx_count(len(users_a | users_b)),
            approx_count(len(users_a & users_b), len(users_a | users_b)),
        )
        for (a, users_a), (b, users_b) in combinations(viewers, 2)
    }
    rows = queries.approx_audience_overlap(spark, awkward_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_price_quantiles(spark, shop_dir, shop_events):
    priced_events = (e for e in shop_events if e.price and e.price > 0)
    prices_by_group = group_by_key(
        ((e.category_l1, e.event_type), e.price) for e in priced_events
    )
    rows = queries.approx_price_quantiles(spark, shop_dir).collect()
    assert {row[:2]: row.price_cnt for row in rows} == {
        key: len(p) for key, p in prices_by_group.items()
    }
    for row in rows:
        prices = np.array(prices_by_group[row[:2]])
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            assert estimate in prices
            assert (
                (prices < estimate).mean() - 0.005
                <= probability
                <= (prices <= estimate).mean() + 0.005
            )


def test_hot_products(spark, shop_dir, shop_events):
    view_counts = Counter(
        e.product_id for e in filter_views(shop_events) if e.product_id is not None
    )
    total = view_counts.total()
    expected = {
        (product, n, total) for product, n in view_counts.items() if n >= 0.002 * total
    }
    assert set(queries.approx_hot_products(spark, shop_dir).collect()) == expected


def test_similar_products_have_no_false_positives_and_high_recall(
    spark, shop_dir, shop_events
):
    expected = brute_force.find_similar_products(shop_events)
    actual = set(queries.approx_similar_products(spark, shop_dir).collect())
    assert actual <= expected
    assert len(actual) >= 0.93 * len(expected) > 50


def test_similar_products_are_found_despite_crawler_traffic(spark):
    # Each similar pair shares seven regular viewers. Three crawlers view all 4,000 products.
    events_df = spark.range(40_000).selectExpr(
        "id div 10 AS product_id",
        "if(id % 10 < 3, -1 - id % 10, id div 20 * 10 + id % 10) AS user_id",
        "'view' AS event_type",
    )
    expected_pairs = [(a, a + 1, 10, 10, 10, 1.0) for a in range(0, 4000, 2)]
    assert sorted(similarity.similar_products(events_df).collect()) == expected_pairs


def test_crawler_only_overlap_generates_no_candidate_pairs(spark):
    # Each of 2,000 products has 31 to 45 exclusive viewers and is viewed by all 20 crawlers.
    viewers_df = spark.range(130_000).selectExpr(
        "id div 65 AS product_id", "id % 65 AS no", "id"
    )
    viewers_df = viewers_df.filter("no < 51 + product_id % 15")
    viewers_df = viewers_df.selectExpr(
        "product_id", "if(no < 20, -1 - no, id) AS user_id"
    )
    with Scratch(spark, "test") as scratch:
        assert similarity.generate_candidate_pairs(
            viewers_df, 0.25, 10, scratch
        ).isEmpty()
