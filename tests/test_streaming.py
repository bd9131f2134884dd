"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, rand

from eventmart import schemas
from eventmart.functions.events import is_cart, is_purchase
from eventmart.operators.cleaning import to_raw
from eventmart.plans import late
from eventmart.session import session_settings
from eventmart.sources.scratch import Scratch
from eventmart.sources.tables import Table
from eventmart.streaming import intake, queries, sql, totals
from eventmart.streaming.carts import CartOutcomes
from eventmart.streaming.schedule import Schedule
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    as_line,
    detail,
    make_event,
    make_df,
    write_landing_files,
    get_physical_plan,
    staged,
)


class FailBeforeCommit(Schedule):
    """Schedule that fails after a micro-batch finishes writing but before Spark commits it."""

    def start(self, stream_df, process_batch, mode="append"):
        def process_batch_and_fail(batch):
            process_batch(batch)
            raise Stopped

        return super().start(stream_df, process_batch_and_fail, mode)


def run_with_restart(start_query, *batches):
    """Run the query on each input batch, forcing one failure and restart on the last."""
    spark = batches[0].sparkSession
    schema = batches[0].schema
    scratch_dir = Scratch(spark, "test").folder
    input_path = (scratch_dir / "inbox").path
    checkpoint_path = (scratch_dir / "progress").path
    for batch_df in batches:
        batch_df.write.parquet(input_path, mode="append")
        stream_df = spark.readStream.schema(schema).parquet(input_path)
        if batch_df is batches[-1]:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(
                    stream_df, FailBeforeCommit(checkpoint_path)
                ).awaitTermination()
        start_query(stream_df, Schedule(checkpoint_path)).awaitTermination()


@pytest.mark.parametrize(
    "name",
    [
        "stream_drop_repeats",
        "stream_user_behavior_upsert",
        "stream_daily_funnel",
        "stream_session_paths",
        "stream_category_traffic",
        "stream_region_sales",
        "stream_cart_outcomes",
    ],
)
def test_results_are_unaffected_by_arrival_order_and_batch_replay(
    spark, awkward_dir, monkeypatch, name
):
    def replay_in_random_batches(df, order, job):
        split_df = Scratch(spark, "test").store(df.withColumn("early", rand(1) < 0.5))
        run_with_restart(
            job,
            *(
                split_df.filter(predicate).drop("early")
                for predicate in ("early", "NOT early")
            ),
        )

    monkeypatch.setattr(queries, "replay", replay_in_random_batches)
    result_df = getattr(queries, name)(spark, awkward_dir)
    assert_matches_sql(result_df, getattr(sql, name.upper()), awkward_dir)


def test_long_running_query_updates_table_after_each_batch(
    spark, new_warehouse, tmp_path
):
    input_path = str(tmp_path / "inbox")
    funnel = totals.LiveFunnel(new_warehouse())
    staged(spark, make_event("wishlist")).write.parquet(input_path)
    stream_df = spark.readStream.schema(schemas.STAGING).parquet(input_path)
    query = funnel.start(
        stream_df, Schedule(str(tmp_path / "progress"), every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert funnel.table.read().isEmpty()
        for view_count in (1, 2):
            staged(spark, make_event("view")).write.parquet(input_path, mode="append")
            query.processAllAvailable()
            assert funnel.table.read().select("pv", "view_users").collect() == [
                (view_count, 1)
            ]
    finally:
        query.stop()


def _make_cart_outcomes_starter(warehouse):
    def start_query(events_df, schedule):
        return outcomes.start(
            events_df.filter(is_cart()), events_df.filter(is_purchase()), schedule
        )

    outcomes = CartOutcomes(warehouse)
    return start_query


@pytest.mark.parametrize(
    "job, as_frame",
    [
        (lambda warehouse: totals.LiveSessions(warehouse).start, detail),
        (lambda warehouse: totals.CategoryTraffic(warehouse).start, detail),
        (
            lambda warehouse: partial(intake.drop_repeats, warehouse.setup("ods")),
            staged,
        ),
        (_make_cart_outcomes_starter, detail),
    ],
    ids=["sessions", "traffic", "repeats", "carts"],
)
def test_batch_does_not_scan_historical_partitions(
    spark, new_warehouse, tmp_path, job, as_frame
):
    warehouse = new_warehouse()
    input_path = str(tmp_path / "inbox")
    start_query = job(warehouse)
    schedule = Schedule(str(tmp_path / "progress"))

    def run_batch(*events):
        batch_df = as_frame(spark, *events)
        batch_df.write.parquet(input_path, mode="append")
        start_query(
            spark.readStream.schema(batch_df.schema).parquet(input_path), schedule
        ).awaitTermination()

    run_batch(
        *(
            make_event("cart", day=f"2023-{month:02d}-05", user_session=str(month))
            for month in range(1, 11)
        )
    )
    historical_files = list(tmp_path.glob("home of */**/data/*/*.parquet"))
    assert len(historical_files) >= 10
    for file in historical_files:
        # Corrupt the file so that any batch that reads it fails.
        file.write_bytes(bytes(file.stat().st_size))
    run_batch(make_event("cart"))
    run_batch(make_event("purchase", clock="09:10:00"))


def test_deduplication_pushes_down_event_time_filter(spark, warehouse, monkeypatch):
    late.append_new_events(
        warehouse.ods, to_raw(staged(spark, make_event(clock="08:00:00")))
    )
    plans = []
    monkeypatch.setattr(
        Table, "append", lambda _, df: plans.append(get_physical_plan(df))
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        late.append_new_events(
            warehouse.ods, to_raw(staged(spark, make_event(clock="17:00:00")))
        )
    assert f"GreaterThanOrEqual(event_time,{DAY_1} 17:00:00 UTC)" in plans[0]


def test_purchase_matches_cart_from_previous_period(spark, new_warehouse):
    warehouse = new_warehouse()
    first_batch = [
        make_event("cart", clock="09:30:00"),
        make_event("purchase", BOB, clock="10:29:59"),
    ]
    first_batch += [make_event("cart", product_id=2)]
    second_batch = [
        make_event("purchase", clock="10:30:00"),
        make_event("cart", BOB, clock="09:30:00"),
    ]
    run_with_restart(
        _make_cart_outcomes_starter(warehouse),
        detail(spark, *first_batch),
        detail(spark, *second_batch),
    )
    outcomes_df = (
        CartOutcomes(warehouse).table.read().select("user_id", "product_id", "outcome")
    )
    expected = [(ANN, 1, "bought"), (ANN, 2, "abandoned"), (BOB, 1, "bought")]
    assert_same_rows(outcomes_df.collect(), expected)


def test_lateness_routing_handles_same_arrival_time_across_batches(spark, tmp_path):
    def make_batch(*arrivals):
        rows = [
            make_event(day=day, received_at=datetime(2024, 3, 5, hour))
            for day, hour in arrivals
        ]
        return make_df(spark, schemas.LATE_EVENTS, rows)

    router = intake.LatenessRouter(spark, str(tmp_path / "routes"))
    first_batch_df = make_batch((DAY_3, 1), ("2030-01-01", 1), ("n/a", 1))
    run_with_restart(
        router.start, first_batch_df, make_batch((DAY_1, 1), (DAY_1, 2), (DAY_2, 2))
    )
    routes_df = router.read().select(
        left("event_time", lit(10)), F.hour("received_at"), "route"
    )
    expected = [
        (DAY_3, 1, "on_time"),
        ("2030-01-01", 1, "future"),
        ("n/a 09:00:", 1, "unreadable"),
        (DAY_1, 1, "on_time"),
        (DAY_1, 2, "late"),
        (DAY_2, 2, "on_time"),
    ]
    assert_same_rows(routes_df.collect(), expected)


def test_ods_ingestion_is_exactly_once_after_lost_commit(spark, tmp_path):
    ods_path = str(tmp_path / "ods")
    checkpoint_path = tmp_path / "progress"
    landing = write_landing_files(
        spark, tmp_path, {"a.csv": [as_line(make_event()), "junk"]}
    )
    intake.start_ods_ingestion(
        landing, ods_path, Schedule(str(checkpoint_path))
    ).awaitTermination()
    for commit_file in (checkpoint_path / "commits").iterdir():
        commit_file.unlink()

    write_landing_files(
        spark,
        tmp_path,
        {
            "b.csv": [as_line(make_event(user=BOB))],
            "c.csv.tmp": [as_line(make_event())],
        },
    )
    intake.start_ods_ingestion(
        landing, ods_path, Schedule(str(checkpoint_path))
    ).awaitTermination()
    ods_df = spark.read.schema(schemas.ODS).parquet(ods_path).select("user_id", "dt")
    assert_same_rows(ods_df.collect(), [(ANN, DAY_1), (BOB, DAY_1)])
