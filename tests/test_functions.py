from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import struct

from eventmart.functions import times
from eventmart.functions.money import purchase_amt
from eventmart.functions.rates import rounded_ratio
from eventmart.operators.cleaning import clean
from tests.rows import detail, make_event, staged


@pytest.mark.parametrize("places", [2, 4])
def test_ratios_round_half_up_on_the_exact_quotient(spark, places):
    counts_df = spark.range(161 * 161).selectExpr(
        "id div 161 AS top", "id % 161 AS bottom"
    )
    step = Decimal(10) ** -places
    for numerator, denominator, ratio in counts_df.select(
        "*", rounded_ratio("top", "bottom", places)
    ).collect():
        expected = (
            (Decimal(numerator) / denominator).quantize(step, ROUND_HALF_UP)
            if denominator
            else None
        )
        assert ratio == (None if expected is None else float(expected))


def test_purchase_amt_is_exact_and_ignores_non_purchase_events(spark):
    purchases = [make_event("purchase", price=price) for price in (0.1, 0.2, None)]
    assert (
        detail(spark, *purchases, make_event("cart"))
        .agg(purchase_amt())
        .first()
        .purchase_amt
        == 0.3
    )


def test_parses_only_valid_timestamps_in_export_format(spark):
    expected = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-02-29 10:00:00 UTC": None,
        "2024-03-01 24:00:00 UTC": None,
        "0000-00-00 00:00:00 UTC": None,
        "2024-03-01 10:00:00 UTC UTC": None,
        "2024-03-01T10:00:00": None,
        "2024-03-01": None,
    }
    staged_df = staged(spark, *(make_event(event_time=text) for text in expected))
    assert (
        dict(staged_df.select("event_time", times.parse_event_time()).collect())
        == expected
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    new_york_dst_gap_df = detail(spark, make_event(day="2024-03-10", clock="02:30:00"))
    seconds = times.epoch_seconds()
    result_df = new_york_dst_gap_df.select(
        times.hour_of(), times.week_of(), times.from_epoch_seconds(seconds), seconds
    )
    event_ts = datetime(2024, 3, 10, 2, 30)
    assert result_df.first() == (
        event_ts.replace(minute=0),
        date(2024, 3, 4),
        event_ts,
        1_710_037_800,
    )


def test_category_codes_split_into_three_levels(spark):
    expected = {
        "toys": ("toys", None, None),
        "p.q.r.s": ("p", "q", "r"),
        "p..r": ("p", "", "r"),
        "": ("", None, None),
        None: (None, None, None),
    }
    cleaned_df = clean(
        staged(
            spark, *(make_event(category_code=code, brand=code) for code in expected)
        )
    )
    levels_df = cleaned_df.select(
        "brand", struct("category_l1", "category_l2", "category_l3")
    )
    assert dict(levels_df.collect()) == expected
