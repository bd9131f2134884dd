"""Test migration shuffles and that the row comparison is exact regardless of partitioning."""

import re
from collections import Counter

import pytest

from eventmart.plans import migration
from eventmart.plans.warehouse import ORC_LAYOUT
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import Table
from tests.compare import assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    DAY_1,
    DAY_2,
    DAY_3,
    detail,
    make_event,
    get_physical_plan,
)

VISITOR_EVENTS = [
    make_event(user=300_000 + n, day=day) for n in range(100) for day in (DAY_1, DAY_2)
]


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the last DataFrame written to each table."""
    plans, original_write = {}, Table._write_aside

    def record_plan_and_write(table, df, folder):
        plans[table.name] = get_physical_plan(df)
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write_aside", record_plan_and_write)
    return plans


def get_shuffle_keys(df) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", get_physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_migration_write_shuffles_only_for_bucketed_target(
    spark, new_warehouse, write_plans
):
    source, bucketed = (new_warehouse(ORC_LAYOUT).setup("dwd").dwd for _ in range(2))
    unbucketed = new_warehouse().setup("dwd").dwd
    events_df = detail(
        spark,
        *VISITOR_EVENTS,
        make_event(),
        make_event(),
        make_event(user=None, dt=None),
    )
    source.overwrite(events_df)
    migration.migrate(source, unbucketed)
    migration.migrate(unbucketed, bucketed)
    assert (
        "Exchange" not in write_plans[unbucketed.name]
        and "Exchange" in write_plans[bucketed.name]
    )
    for table in (unbucketed, bucketed):
        assert_same_rows(table.read().collect(), events_df.collect())


def test_comparison_partitions_by_day_and_user_except_for_hot_keys(spark):
    uniform_df = materialize(detail(spark, *VISITOR_EVENTS))
    shuffle_keys = get_shuffle_keys(migration.compare_detail(uniform_df, uniform_df))
    assert ["dt", "user_id"] in shuffle_keys and uniform_df.columns not in shuffle_keys

    skewed_df = materialize(detail(spark, *VISITOR_EVENTS, *[make_event()] * 200))
    shuffle_keys = get_shuffle_keys(migration.compare_detail(skewed_df, skewed_df))
    assert ["dt", "user_id"] in shuffle_keys and skewed_df.columns in shuffle_keys


@pytest.mark.parametrize("busy_user", [ANN, None])
def test_comparison_counts_nulls_and_duplicates_for_hot_and_regular_keys(
    spark, busy_user
):
    hot_events = [
        make_event("purchase", busy_user, product_id=n % 3) for n in range(200)
    ]
    null_events = [
        make_event(user=None, day=DAY_2),
        make_event(user=BOB, dt=None, user_session=None),
    ] * 2
    source_df = detail(
        spark,
        *VISITOR_EVENTS,
        *hot_events,
        *null_events,
        make_event(user=BOB),
        make_event(day=DAY_3),
    )
    target_df = detail(
        spark,
        *VISITOR_EVENTS[1:],
        *hot_events[2:],
        *null_events[1:],
        make_event(user=BOB, brand=""),
    )

    def compute_expected_row(day) -> tuple:
        old, new = (
            Counter(r for r in df.collect() if r.dt == day)
            for df in (source_df, target_df)
        )
        user_ids = {row.user_id for row in new} - {None}
        purchase_total = sum(
            row.price for row in new.elements() if row.event_type == "purchase"
        )
        return (
            day,
            old.total(),
            new.total(),
            ((old - new) + (new - old)).total(),
            len(user_ids),
            purchase_total,
        )

    comparison_df = migration.compare_detail(source_df, target_df).drop(
        "first_ts", "last_ts", "max_category_id"
    )
    assert_same_rows(
        comparison_df.collect(), map(compute_expected_row, (DAY_1, DAY_2, DAY_3, None))
    )


def test_migrates_empty_table(new_warehouse):
    source = new_warehouse(ORC_LAYOUT).setup("dwd").dwd
    target = new_warehouse().setup("dwd").dwd
    assert migration.migrate(source, target).collect() == [] and target.read().isEmpty()
