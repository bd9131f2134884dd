"""Ingest late-arriving events that missed their daily export, without reloading the day."""

import math
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, when

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.functions.events import STAGE_COUNTS, STAGE_USERS
from eventmart.operators.cleaning import clean, to_raw
from eventmart.operators.joins import join_on
from eventmart.operators.summaries import add_user_behavior, daily_funnel, user_behavior
from eventmart.plans.build import build_dwd, summarise
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.scratch import Scratch, materialize
from eventmart.sources.tables import Table

_RANGES_PER_SCAN = 32


def append_raw(warehouse: Warehouse, late_events: DataFrame) -> list[str]:
    """Append valid late events to the raw layer as new files and return the affected days."""
    return warehouse.ods.append(to_raw(late_events, warehouse.validity))


def _build_time_range_filter(events: DataFrame) -> Column:
    """Build a predicate that covers all the event times and can be pushed down to skip files.

    There is one range per hour. If there are too many, adjacent ranges are merged.
    """
    event_time = col("event_time")
    hourly_bounds = events.groupBy(substring(event_time, 1, len("yyyy-MM-dd HH"))).agg(
        F.min(event_time), F.max(event_time)
    )
    all_ranges = [(start, end) for _, start, end in hourly_bounds.collect()]
    ranges = sorted(set(all_ranges) - {(None, None)})
    range_groups = batched(ranges, math.ceil(len(ranges) / _RANGES_PER_SCAN) or 1)
    null_filter = event_time.isNull() if len(ranges) < len(all_ranges) else lit(False)
    return reduce(
        or_,
        (event_time.between(group[0][0], group[-1][1]) for group in range_groups),
        null_filter,
    )


def _find_new_events(ods: Table, candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `candidates` (distinct raw-layer events) that are not already in the table.

    Duplicates share an event time, so only the candidates' time ranges are scanned. A semi join
    filters those rows first, avoiding a shuffle when the candidates are small enough to broadcast.
    """
    join_keys = schemas.ODS.names
    candidates, days = scratch.store_with_values(candidates, "dt")
    ods.recover()
    ods.adopt_partitions(days)
    stored = ods.read(days).filter(_build_time_range_filter(candidates))
    duplicates = join_on(
        stored, candidates.select(*join_keys), join_keys, "semi"
    ).distinct()
    return join_on(candidates, duplicates, join_keys, "anti")


def append_new_events(ods: Table, raw_events: DataFrame) -> None:
    """Deduplicate raw-layer events and append those that are not already in the table."""
    with Scratch(ods.spark, "unseen") as scratch:
        ods.append(
            _find_new_events(
                ods, raw_events.select(*schemas.ODS.names).distinct(), scratch
            )
        )


def insert_new_late_events(warehouse: Warehouse, late_events: DataFrame) -> DataFrame:
    """Deduplicate and append late events that have a `received_at`, like `append_new_events`.

    Returns the inserted events with `first_received_at`. A rerun inserts nothing.
    """
    deduplicated = (
        to_raw(late_events, warehouse.validity)
        .groupBy(*schemas.ODS.names)
        .agg(F.min("received_at").alias("first_received_at"))
    )
    with Scratch(warehouse.spark, "unseen") as scratch:
        new_events = materialize(_find_new_events(warehouse.ods, deduplicated, scratch))
    warehouse.ods.append(new_events)
    return new_events


def backfill_late_events(warehouse: Warehouse, late_events: DataFrame) -> list[str]:
    """Backfill late events into all four layers, skipping duplicates, and return their days.

    Downstream layers are rebuilt for these days even if no events were new, so an interrupted
    run can be completed by rerunning it.
    """
    raw_events = to_raw(late_events, warehouse.validity)
    days = [day for (day,) in raw_events.select("dt").distinct().collect()]
    warehouse.ods.recover()
    days_without_raw = set(warehouse.dwd.partitions()) - set(warehouse.ods.partitions())
    if unrebuildable_days := days_without_raw.intersection(days):
        raise CheckFailed(
            f"days without raw events cannot be rebuilt: {sorted(unrebuildable_days, key=str)}"
        )
    append_new_events(warehouse.ods, raw_events)
    summarise(warehouse, build_dwd(warehouse, days))
    return days


def merge_user_behavior(
    warehouse: Warehouse, events: DataFrame, batch_id: str
) -> list[str]:
    """Upsert a batch of staged events into the summary layer and return the affected days.

    Counts and spend are added to matching user-days and new ones are inserted. The detail layer
    is not read, and other partitions are not rewritten. Each `batch_id` is applied only once.
    """
    increments = user_behavior(clean(events, warehouse.validity))
    return warehouse.dws.merge(increments, add_user_behavior, batch_id)


def with_merge_action(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the summary layer with the `merge_action` that merging `events` applied to each row."""
    batch_counts = clean(events, warehouse.validity).groupBy("user_id", "dt").count()
    action = (
        when(col("count").isNull(), "unchanged")
        .when(
            col("count") == sum(col(name).cast("long") for name in STAGE_COUNTS),
            "inserted",
        )
        .otherwise("updated")
    )
    merged = join_on(warehouse.dws.read(), batch_counts, ["user_id", "dt"], "left")
    return merged.select(*schemas.DWS.names, action.alias("merge_action"))


def refresh_funnel(
    warehouse: Warehouse, late_events: DataFrame, batch_id: str
) -> DataFrame:
    """Append late events to the detail layer and recompute the funnel for the affected days.

    Distinct user counts are not additive, so those days are recomputed, along with their summaries
    if the summary table exists. Each `batch_id` is appended only once, so retries are idempotent.
    Returns each day's previous user counts alongside its new funnel.
    """
    days = warehouse.dwd.append(
        clean(late_events, warehouse.validity), change_id=batch_id
    )
    warehouse.ads.recover()
    old_user_counts = (col(name).alias(f"old_{name}") for name in STAGE_USERS)
    old_funnel = materialize(warehouse.ads.read(days).select("dt", *old_user_counts))
    if warehouse.dws.exists():
        summarise(warehouse, days)
    else:
        warehouse.ads.overwrite(daily_funnel(user_behavior(warehouse.dwd.read(days))))
    return join_on(old_funnel, warehouse.ads.read(days), ["dt"], "right")
