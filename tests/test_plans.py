"""Check the physical plan properties that the core jobs rely on to scale."""

import re

import pytest

from eventmart.operators.cleaning import clean
from eventmart.operators.summaries import daily_funnel, user_behavior
from eventmart.reports import sales, spending, traffic
from eventmart.sources import datasets
from eventmart.sources.records import cast_with_defects, parse_lines, filter_well_formed
from tests.rows import get_physical_plan


@pytest.fixture(scope="module")
def archive(spark, shop_dir):
    return datasets.detail_archive(spark, shop_dir)


def get_scanned_columns(plan: str) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_lines_are_parsed_once_and_cleaned_without_a_shuffle(spark, shop_dir):
    records_df = cast_with_defects(parse_lines(datasets.landing_lines(spark, shop_dir)))
    plan = get_physical_plan(clean(filter_well_formed(records_df)))
    assert plan.count("from_csv") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_funnel_prunes_columns_and_avoids_expand(archive):
    plan = get_physical_plan(daily_funnel(user_behavior(archive)))
    assert get_scanned_columns(plan) == {"event_type", "user_id", "dt"}
    assert "Expand" not in plan


def test_view_filter_is_pushed_down_to_scan(archive):
    assert "EqualTo(event_type,view)" in get_physical_plan(traffic.daily_pv_uv(archive))


def test_top_n_queries_limit_each_partition_before_merging(archive):
    assert "TakeOrderedAndProject" in get_physical_plan(
        spending.get_top_spenders(user_behavior(archive))
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(sales.top_products_per_category(archive)),
    )
