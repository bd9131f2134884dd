import random
from collections import Counter
from itertools import combinations

import pytest

from eventmart.mining import attribution, baskets, identities, queries
from eventmart.sources.datasets import detail_archive
from eventmart.sources.scratch import Scratch
from tests import brute_force
from tests.rows import ANN, BOB, detail, make_event


def make_purchases_df(spark, transactions):
    purchases = (
        (user, product)
        for user, basket in enumerate(transactions, ANN)
        for product in basket
    )
    return detail(
        spark,
        *(
            make_event("purchase", user, product_id=product)
            for user, product in purchases
        ),
    )


def test_removal_effects_match_brute_force(spark, awkward_dir, awkward_events):
    expected = brute_force.compute_markov_attribution(awkward_events)
    rows = queries.category_attribution(spark, awkward_dir).collect()
    assert len(rows) == len(expected)
    for category, session_count, conversion_prob, removal_effect in rows:
        assert (session_count, conversion_prob, removal_effect) == pytest.approx(
            expected[category], abs=1e-9
        )
        assert (
            (conversion_prob == 0)
            == (removal_effect == 0)
            == (expected[category][1] == 0)
        )


def test_removal_effects_with_zero_or_one_conversion(spark):
    view_events = [make_event(category_id=1), make_event(user=BOB, category_id=2)]
    no_conversion_df = attribution.category_attribution(detail(spark, *view_events))
    assert sorted(no_conversion_df.collect()) == [(1, 1, 0.0, None), (2, 1, 0.0, None)]
    one_conversion_df = attribution.category_attribution(
        detail(spark, *view_events, make_event("purchase"))
    )
    assert sorted(one_conversion_df.collect()) == [(1, 1, 1.0, 1.0), (2, 1, 0.0, 0.0)]


def test_removal_effects_with_many_categories(spark):
    # For each of 600 category pairs, one session views both and converts; another views only the first.
    events = []
    for category_id in range(0, 1200, 2):
        buyer = ANN + category_id
        non_buyer = ANN + category_id + 1
        views = (
            (buyer, category_id),
            (buyer, category_id + 1),
            (non_buyer, category_id),
        )
        events += [
            make_event("purchase", buyer),
            *(make_event(user=u, category_id=c) for u, c in views),
        ]
    rows = sorted(attribution.category_attribution(detail(spark, *events)).collect())
    assert len(rows) == 1200
    for i, row in enumerate(rows):
        assert row == pytest.approx((i, 2 - i % 2, 0.5 + i % 2 / 2, 1 / 600))


def test_large_basket_candidates_exclude_pairs_that_occur_once(spark):
    # Every pair of the 200 baskets shares one product (199 per basket). The first two share one more.
    basket_pairs = list(combinations(range(200), 2)) + [(0, 1)]
    items_by_basket = brute_force.group_by_key(
        (basket_id, item)
        for item, pair in enumerate(basket_pairs)
        for basket_id in pair
    )
    events_df = make_purchases_df(spark, items_by_basket.values())
    with Scratch(spark, "test") as scratch:
        _, items_df = baskets.Baskets.of(events_df, scratch).common(2, scratch)
        assert baskets.generate_candidate_pairs(items_df, scratch).collect() == [
            (0, len(basket_pairs) - 1, 0)
        ]


def test_identical_large_baskets_generate_each_pair_once_per_basket(spark):
    events_df = make_purchases_df(spark, [range(40)] * 30)
    with Scratch(spark, "test") as scratch:
        _, items_df = baskets.Baskets.of(events_df, scratch).common(2, scratch)
        assert baskets.generate_candidate_pairs(items_df, scratch).count() <= 30 * 780
    assert [
        row.pair_baskets for row in baskets.co_purchase_pairs(events_df).collect()
    ] == [30] * 780


def test_co_purchase_counts_include_large_baskets(spark):
    rng = random.Random(5)
    transactions = [
        sorted(rng.sample(range(60), size)) for size in [1, 2, 3, 4] * 40 + [30, 40, 50]
    ]
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    rows = baskets.co_purchase_pairs(make_purchases_df(spark, transactions)).collect()
    expected = {pair: count for pair, count in pair_counts.items() if count >= 2}
    assert {row[:2]: row.pair_baskets for row in rows} == expected


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    transactions = [sorted(rng.sample(range(14), rng.randint(1, 6))) for _ in range(40)]
    transactions += [[2, 9, 10, 11, 12]] * 3 + [list(range(12))]
    itemset_counts = Counter(
        ",".join(map(str, itemset))
        for basket in transactions
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    rows = baskets.frequent_baskets(make_purchases_df(spark, transactions)).collect()
    expected = {
        itemset: count for itemset, count in itemset_counts.items() if count >= 3
    }
    assert {row.products: row.basket_cnt for row in rows} == expected


def test_users_sharing_hot_session_resolve_to_one_identity(spark):
    events_df = spark.range(30_000).selectExpr(
        "id AS user_id",
        "element_at(array('kiosk', '', NULL), int(id % 3 + 1)) AS user_session",
    )
    expected = [
        (user_id, user_id, 1) if user_id % 3 else (user_id, 0, 10_000)
        for user_id in range(30_000)
    ]
    assert sorted(identities.linked_accounts(events_df).collect()) == expected
