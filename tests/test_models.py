"""Evaluate models on held-out dates and check that holdout data does not leak into training."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import islice, pairwise
from statistics import mode

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventmart.models import cart_conversion, forecast, propensity, segments
from eventmart.models.classifier import Classifier, evaluate_scores
from eventmart.models.queries import CUTOFF
from eventmart.models.recommendations import TasteModel, product_recommendations
from eventmart.models.vectors import product_vectors
from eventmart.sources.datasets import detail_archive
from tests.brute_force import (
    area_under_roc,
    group_by_key,
    get_session_paths,
    filter_purchases,
    filter_views,
)
from tests.rows import ANN, BOB, CAT, detail, make_event

CUTOFF_TS = datetime(2019, 10, 18)


@pytest.fixture(scope="module")
def archive(spark, shop_dir):
    return detail_archive(spark, shop_dir)


def filter_before(events_df, cutoff_date: date):
    return events_df.where(col("event_ts").cast("date") < lit(cutoff_date))


def test_propensity_outperforms_purchase_count_baseline(archive, shop_events, tmp_path):
    scored_df = propensity.purchase_propensity(archive, CUTOFF, str(tmp_path / "model"))
    users_pdf = scored_df.orderBy("user_id").toPandas()
    known_users = {
        e.user_id for e in shop_events if e.event_ts and e.event_ts < CUTOFF_TS
    }
    purchase_offsets = [
        (e.user_id, e.event_ts - CUTOFF_TS)
        for e in filter_purchases(shop_events)
        if e.event_ts
    ]
    past_purchases = Counter(
        user for user, offset in purchase_offsets if offset.days < 0
    )
    holdout_buyers = {
        user for user, offset in purchase_offsets if 0 <= offset.days < 14
    }
    expected = [
        (user, past_purchases[user], user in holdout_buyers)
        for user in sorted(known_users)
    ]
    assert (
        list(zip(users_pdf.user_id, users_pdf.past_purchases, users_pdf.bought))
        == expected
    )

    auc = area_under_roc(users_pdf.score, users_pdf.bought)
    assert auc >= area_under_roc(users_pdf.past_purchases, users_pdf.bought)
    assert users_pdf.score.mean() == pytest.approx(users_pdf.bought.mean(), abs=0.1)
    assert evaluate_scores(scored_df, "bought").area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    train_only_df = propensity.purchase_propensity(
        filter_before(archive, CUTOFF), CUTOFF, str(tmp_path / "blind")
    )
    assert list(train_only_df.orderBy("user_id").toPandas().score) == pytest.approx(
        list(users_pdf.score)
    )


def test_cart_conversion_outperforms_constant_baseline(
    spark, archive, shop_events, tmp_path
):
    path = str(tmp_path / "model")
    predictions = cart_conversion.predict_cart_conversion(
        archive, CUTOFF, path
    ).collect()
    event_times = group_by_key(
        ((e.event_type, e.user_id, e.user_session, e.product_id), e.event_ts)
        for e in shop_events
        if e.event_ts and e.user_session and e.product_id is not None
    )
    first_cart_times = {
        key[1:]: min(times) for key, times in event_times.items() if key[0] == "cart"
    }
    assert {row[:5] for row in predictions} == {
        (
            *item,
            cart_ts,
            any(
                purchase_ts >= cart_ts for purchase_ts in event_times["purchase", *item]
            ),
        )
        for item, cart_ts in first_cart_times.items()
        if cart_ts >= CUTOFF_TS
    }

    labels, scores = (
        np.array([row[name] for row in predictions]) for name in ("converted", "score")
    )
    log_losses = [
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (scores, labels.mean())
    ]
    assert log_losses[0] < log_losses[1]

    cart_conversion.predict_cart_conversion(
        filter_before(archive, CUTOFF), CUTOFF, f"{path}-blind"
    )
    model = Classifier.load(spark, path)
    train_only_model = Classifier.load(spark, f"{path}-blind")
    assert train_only_model.coefficients == pytest.approx(model.coefficients)


def test_cart_features_exclude_events_at_or_after_cart_time(spark):
    base_events = [make_event("view", clock="08:59:00"), make_event("cart")]
    excluded_events = [
        make_event("view"),
        make_event("cart"),
        make_event("purchase"),
        make_event("cart", clock="09:00:01"),
    ]
    expected, actual = (
        cart_conversion.build_cart_features(detail(spark, *events), CUTOFF)
        .drop("converted")
        .collect()
        for events in (base_events, base_events + excluded_events)
    )
    assert len(expected) == 1 and expected == actual


def test_segmentation_cluster_quality_and_model_reload(spark, archive, tmp_path):
    path = str(tmp_path / "model")
    segments_df = segments.shopper_segments(archive, path).orderBy(
        "view_cnt", "user_id"
    )
    users_pdf = segments_df.toPandas()
    log_features = np.log1p(users_pdf[list(segments.FEATURES)].to_numpy())
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [scaled_features[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(users_pdf))
    predicted = users_pdf.segment.to_numpy()
    baseline = indices * 5 // len(users_pdf)
    assert set(predicted) == set(range(5))
    assert (compute_sq_distances(predicted).argmin(axis=1) == predicted).mean() >= 0.98
    assert (
        compute_sq_distances(predicted)[indices, predicted].sum()
        <= compute_sq_distances(baseline)[indices, baseline].sum()
    )
    reassigned_df = segments.Segmentation.load(spark, path).assign(
        segments_df.drop("segment")
    )
    assert reassigned_df.collect() == segments_df.collect()


def test_identical_users_share_segment_with_few_distinct_feature_vectors(
    spark, tmp_path
):
    events_df = detail(
        spark,
        make_event(),
        make_event(user=BOB),
        make_event(user=CAT),
        make_event("purchase", CAT),
    )
    segments_df = segments.shopper_segments(events_df, str(tmp_path / "model"))
    assert dict(segments_df.select("user_id", "segment").collect()) == {
        ANN: 0,
        BOB: 0,
        CAT: 1,
    }


def test_recommendations_outperform_popularity_baseline(archive, shop_events, tmp_path):
    events = [e for e in shop_events if e.event_ts and e.product_id is not None]
    train_events = [e for e in events if e.event_ts < CUTOFF_TS]
    train_purchases = {
        (e.user_id, e.product_id) for e in filter_purchases(train_events)
    }
    holdout_purchases = {
        (e.user_id, e.product_id)
        for e in filter_purchases(events)
        if e.event_ts >= CUTOFF_TS
    }
    users = {e.user_id for e in train_events}
    buyer_counts = Counter(product for _, product in train_purchases)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        pair
        for user in users
        for pair in islice(
            ((user, p) for p in ranked_products if (user, p) not in train_purchases), 10
        )
    }

    rows = product_recommendations(archive, CUTOFF, str(tmp_path / "a")).collect()
    recommended = {(row.user_id, row.product_id) for row in rows}
    assert Counter(user for user, _ in recommended) == dict.fromkeys(users, 10)
    assert not recommended & train_purchases
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.user_id, -row.score, row.product_id)
    )
    assert len(dict(recommended & holdout_purchases)) > len(
        dict(baseline & holdout_purchases)
    )

    train_only_df = product_recommendations(
        filter_before(archive, CUTOFF), CUTOFF, str(tmp_path / "b")
    )
    assert sorted(train_only_df.collect()) == sorted(rows)


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "model")
    rows = product_recommendations(
        detail_archive(spark, awkward_dir), CUTOFF, path
    ).collect()
    model = TasteModel.load(spark, path)
    products = model.products.collect()
    affinities = {row[:2]: row.taste for row in model.tastes().collect()}
    interactions = {row[:2]: (row.bought, row.own) for row in model.interests.collect()}
    popularity_weight, affinity_weight, interest_weight = model.weights

    def score_products(user):
        for product in products:
            purchased, interest = interactions.get((user, product.product_id), (0, 0.0))
            affinity_score = (
                affinity_weight
                * affinities.get((user, product.category), 0.0)
                * product.in_category
            )
            if not purchased:
                yield -(
                    popularity_weight * product.overall
                    + affinity_score
                    + interest_weight * interest
                ), product.product_id

    assert sorted(rows) == [
        (user, rank, product, -neg_score)
        for user in sorted({user for user, _ in interactions})
        for rank, (neg_score, product) in enumerate(
            sorted(score_products(user))[:10], start=1
        )
    ]


def test_recommends_all_unpurchased_products_for_small_catalog(spark, tmp_path):
    events_df = detail(
        spark,
        make_event("purchase"),
        make_event(product_id=2),
        make_event(user=BOB, product_id=3),
    )
    recommendations_df = product_recommendations(
        events_df, date(2025, 1, 1), str(tmp_path / "model")
    )
    recommended = sorted(recommendations_df.select("user_id", "product_id").collect())
    assert recommended == [(ANN, 2), (ANN, 3), (BOB, 1), (BOB, 2), (BOB, 3)]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(
    archive, shop_events, tmp_path
):
    start_date = date(2019, 10, 25)
    daily_sales = Counter(
        (e.category_l1, e.event_ts.date())
        for e in filter_purchases(shop_events)
        if e.event_ts
    )
    rows = forecast.category_demand_forecast(
        archive, start_date, f"{tmp_path}/a.json"
    ).collect()
    assert {row[:4] for row in rows} == {
        (
            category,
            day,
            daily_sales[category, day],
            daily_sales[category, day - timedelta(7)],
        )
        for category in {category for category, day in daily_sales if day < start_date}
        for day in (start_date + timedelta(n) for n in range(7))
    }
    total_abs_error = sum(abs(row.forecast - row.actual_cnt) for row in rows)
    assert total_abs_error <= sum(
        abs(row.last_week_cnt - row.actual_cnt) for row in rows
    )
    assert json.loads((tmp_path / "a.measures.json").read_text())[
        "error"
    ] == pytest.approx(total_abs_error)

    train_df = filter_before(archive, start_date)
    train_only_rows = forecast.category_demand_forecast(
        train_df, start_date, f"{tmp_path}/b.json"
    ).collect()
    forecasts = {row[:2]: row.forecast for row in rows}
    assert {row[:2]: row.forecast for row in train_only_rows} == pytest.approx(
        forecasts
    )


def test_forecast_has_no_lookback_limit(spark, tmp_path):
    start_date = date(2024, 6, 1)
    daily_purchases = [
        make_event("purchase", day=str(start_date - timedelta(age)))
        for age in range(1, 100)
    ]
    old_purchases = [
        make_event("purchase", day=str(start_date - timedelta(70)), category_l1="toys")
    ] * 50
    events_df = detail(
        spark,
        *daily_purchases,
        *old_purchases,
        make_event("purchase", day="1970-01-01"),
    )
    forecast_df = forecast.category_demand_forecast(
        events_df, start_date, f"{tmp_path}/model.json", days=1
    )
    forecasts = dict(forecast_df.select("category_l1", "forecast").collect())
    toys_weight = 50 * 2**-5
    other_weight = sum(2 ** (-age / 14) for age in range(1, 100))
    toys_share = toys_weight / (toys_weight + other_weight)
    assert forecasts == pytest.approx({"toys": toys_share, None: 1 - toys_share})


def test_weekly_seasonality_is_robust_to_outlier():
    weekly_pattern = np.array([100, 100, 100, 100, 120, 200, 180])
    daily_totals = np.tile(weekly_pattern, 6)
    daily_totals[-10] = 5000
    assert forecast.forecast_series(daily_totals, 7) == pytest.approx(
        weekly_pattern, rel=0.01
    )


def test_substitutes_outperform_popularity_baseline_on_holdout_sessions(
    archive, shop_events
):
    rows = product_vectors(filter_before(archive, CUTOFF).drop("category_id")).collect()
    vectors = {row.product_id: np.array(row.vector) for row in rows}
    valid_views = [
        e for e in filter_views(shop_events) if e.event_ts and e.product_id is not None
    ]
    view_counts = Counter(e.product_id for e in valid_views if e.event_ts < CUTOFF_TS)
    assert vectors.keys() == view_counts.keys()
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    predicted = {
        row.product_id: row.substitute_id
        for row in rows
        if row.substitute_id is not None
    }
    for row in (row for row in rows if row.product_id in predicted):
        cosine = vectors[row.product_id] @ vectors[row.substitute_id]
        assert row.substitute_id != row.product_id
        assert row.similarity == pytest.approx(cosine, abs=1e-5)

    train_session_keys = {
        (e.user_id, e.user_session) for e in valid_views if e.event_ts < CUTOFF_TS
    }
    holdout_sessions = [
        set(path)
        for key, path in get_session_paths(valid_views, "product_id").items()
        if key not in train_session_keys
    ]

    def count_hits(substitutes: dict) -> int:
        return sum(
            substitutes.get(product) in viewed
            for viewed in holdout_sessions
            for product in viewed
        )

    top_product, second_product = (product for product, _ in view_counts.most_common(2))
    assert count_hits(predicted) > 1.2 * count_hits(
        dict.fromkeys(view_counts, top_product) | {top_product: second_product}
    )


def test_vectors_predict_category_better_than_most_frequent_transition(
    spark, shop_dir, shop_events
):
    categories = {e.product_id: e.category_id for e in shop_events if e.category_id}
    unlabelled_df = detail_archive(spark, shop_dir).withColumn("category_id", lit(0))
    substitutes_df = product_vectors(unlabelled_df).select(
        "product_id", "substitute_id"
    )
    predicted = dict(substitutes_df.dropna().collect())
    transitions = [
        pair
        for path in get_session_paths(shop_events, "product_id").values()
        for pair in pairwise(path)
    ]
    adjacency = group_by_key(transitions + [pair[::-1] for pair in transitions])
    baseline = {product: mode(neighbors) for product, neighbors in adjacency.items()}

    def compute_accuracy(substitutes: dict) -> float:
        return np.mean(
            [categories.get(a) == categories.get(b) for a, b in substitutes.items()]
        )

    assert predicted.keys() == baseline.keys()
    assert compute_accuracy(predicted) > compute_accuracy(baseline)
