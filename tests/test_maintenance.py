"""Test late-arriving events, user erasure, compaction, migration and detail-layer storage layouts."""

import random
from datetime import date, datetime
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.plans import (
    build,
    clustering,
    compaction,
    erasure,
    expiry,
    late,
    migration,
    queries,
    sql,
)
from eventmart.plans.products import ProductDimension
from eventmart.plans.warehouse import ORC_LAYOUT, StorageLayout, Warehouse
from eventmart.session import session_settings
from eventmart.sources import datasets
from eventmart.sources.external import export_by_day
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import BucketSpec, Table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    CAT,
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    detail,
    make_event,
    get_file_paths,
    make_df,
    get_physical_plan,
    staged,
    stop,
)

STORED_EVENTS = (
    make_event(),
    make_event("purchase", BOB),
    make_event("view", BOB, DAY_2),
    make_event("view", CAT, DAY_3),
)
MONDAY = datetime(2024, 3, 4)


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.staging.overwrite(staged(spark, *STORED_EVENTS))
    build.build_layers(warehouse, warehouse.staging.read())
    return warehouse


def make_late_events_df(spark, *events):
    return make_df(
        spark,
        schemas.LATE_EVENTS,
        [event | {"received_at": MONDAY} for event in events],
    )


def make_erasure_request_df(spark, user_id):
    profiles = [{"user_id": user_id, "erase_requested_at": MONDAY}, {"user_id": CAT}]
    return make_df(spark, schemas.USER_PROFILES, profiles)


def test_late_batch_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, loaded
):
    unaffected_files = get_file_paths(loaded.dws, DAY_2)
    batch_df = make_late_events_df(
        spark, make_event("purchase", BOB), make_event("cart", CAT)
    )
    for _ in range(2):
        assert late.merge_user_behavior(loaded, batch_df, "monday") == [DAY_1]
    expected = [
        (ANN, 1, 0, 0, 0.0, DAY_1),
        (BOB, 0, 0, 2, 20.0, DAY_1),
        (CAT, 0, 1, 0, 0.0, DAY_1),
    ]
    assert_same_rows(loaded.dws.read([DAY_1]).collect(), expected)
    assert get_file_paths(loaded.dws, DAY_2) == unaffected_files


def test_late_insert_skips_duplicates_and_preserves_existing_files(spark, loaded):
    files_before = get_file_paths(loaded.ods)
    batch_df = make_late_events_df(
        spark, STORED_EVENTS[0], make_event("cart"), make_event("cart")
    )
    assert [
        row.event_type
        for row in late.insert_new_late_events(loaded, batch_df).collect()
    ] == ["cart"]
    assert late.insert_new_late_events(loaded, batch_df).isEmpty()
    assert loaded.ods.read().count() == len(STORED_EVENTS) + 1
    assert get_file_paths(loaded.ods) > files_before


def test_late_insert_deduplicates_against_unregistered_partitions(spark, loaded):
    unregistered_event = make_event(day="2024-03-09")
    export_by_day(
        make_df(spark, schemas.ODS, [unregistered_event]), loaded.ods.data, "parquet"
    )
    assert late.insert_new_late_events(
        loaded, make_late_events_df(spark, unregistered_event)
    ).isEmpty()
    assert loaded.ods.read().count() == len(STORED_EVENTS) + 1


def test_backfill_completes_partial_run_that_only_updated_ods(spark, loaded):
    batch_df = make_late_events_df(spark, STORED_EVENTS[0], make_event("cart"))
    late.insert_new_late_events(loaded, batch_df)
    assert late.backfill_late_events(loaded, batch_df) == [DAY_1]
    assert loaded.dwd.read([DAY_1]).count() == 3
    assert loaded.ads.read([DAY_1]).collect() == [(1, 1, 1, 1.0, 1.0, DAY_1)]


def test_backfill_fails_if_ods_partition_was_dropped(spark, loaded):
    loaded.ods.drop_partitions([DAY_1])
    with pytest.raises(CheckFailed, match=DAY_1):
        late.backfill_late_events(
            loaded, make_late_events_df(spark, make_event("cart"))
        )
    assert loaded.dwd.read([DAY_1]).count() == 2


def test_funnel_refresh_is_idempotent(spark, loaded):
    batch_df = make_late_events_df(
        spark, make_event("purchase", BOB), make_event("cart", CAT)
    )
    for old_cart_users in (0, 1):
        restated_rows = late.refresh_funnel(loaded, batch_df, "monday").collect()
        assert restated_rows == [(DAY_1, 1, old_cart_users, 1, 1, 1, 1, 1.0, 1.0)]
        assert loaded.dwd.read([DAY_1]).count() == 4
        assert loaded.dws.read().groupBy().sum("purchase_amt").first() == (20.0,)


@pytest.mark.parametrize(
    "stopping", [(expiry, "differing_rows"), (Table, "drop_partitions")]
)
def test_expired_partitions_are_archived_exactly_once_after_interruption(
    spark, loaded, monkeypatch, stopping
):
    cutoff = date.fromisoformat(DAY_3)
    expired_rows = loaded.dwd.read([DAY_1, DAY_2]).collect()
    unaffected_files = get_file_paths(loaded.dwd, DAY_3) | get_file_paths(loaded.dws)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*stopping, stop)
        expiry.archive_expired_partitions(loaded, cutoff)
    assert_same_rows(
        expiry.archive_expired_partitions(loaded, cutoff).read().collect(), expired_rows
    )
    assert get_file_paths(loaded.dwd) | get_file_paths(loaded.dws) == unaffected_files

    loaded.dwd.append(detail(spark, STORED_EVENTS[0]))
    assert (
        expiry.archive_expired_partitions(loaded, cutoff).read().count()
        == len(expired_rows) + 1
    )
    assert loaded.dwd.partitions() == [DAY_3]


def test_erasure_applies_to_all_layers_and_drops_empty_partitions(spark, loaded):
    unaffected_files = get_file_paths(loaded.dwd, DAY_3)
    runs_schema = schemas.columns(schemas.STAGING, run_no=schemas.INT)
    runs_table = loaded.add_table("ods", "runs", runs_schema, partition_by="run_no")
    runs_table.append(
        make_df(
            spark,
            runs_schema,
            [row | {"run_no": i // 3} for i, row in enumerate(STORED_EVENTS)],
        )
    )
    reopened_warehouse = Warehouse(spark, loaded.root.path, loaded.name)
    erased_counts_df = erasure.erase_users(
        reopened_warehouse, make_erasure_request_df(spark, BOB)
    )
    assert dict(erased_counts_df.collect()) == {DAY_1: 1, DAY_2: 1}
    for table in (loaded.staging, loaded.ods, loaded.dwd, loaded.dws, runs_table):
        assert {row.user_id for row in table.read_files().collect()} == {ANN, CAT}
    assert loaded.dwd.partitions() == loaded.ads.partitions() == [DAY_1, DAY_3]
    assert loaded.ads.read([DAY_1]).first().purchase_users == 0
    assert get_file_paths(loaded.dwd, DAY_3) == unaffected_files

    files_after_erasure = get_file_paths(loaded.dwd)
    assert erasure.erase_users(loaded, make_erasure_request_df(spark, BOB)).isEmpty()
    assert get_file_paths(loaded.dwd) == files_after_erasure


def test_erasure_preserves_bucketing_in_orc_layout(spark, new_warehouse):
    warehouse = new_warehouse(ORC_LAYOUT).setup()
    user_ids = range(BOB, BOB + 20)
    build.build_layers(
        warehouse,
        staged(
            spark, *STORED_EVENTS, *(make_event(user=user_id) for user_id in user_ids)
        ),
    )
    erasure.erase_users(warehouse, make_erasure_request_df(spark, BOB))
    remaining_users_df = warehouse.dwd.read().select("user_id").distinct()
    assert "Exchange" not in get_physical_plan(remaining_users_df)
    assert sorted(user_id for (user_id,) in remaining_users_df.collect()) == [
        ANN,
        *user_ids[1:],
    ]


def test_erasure_fails_if_orphan_file_contains_user(spark, loaded):
    detail(spark, make_event(user=ANN + 9)).write.parquet(
        (loaded.dwd.home / "stray").path
    )
    with pytest.raises(CheckFailed, match="still hold 1 rows"):
        erasure.erase_users(loaded, make_erasure_request_df(spark, ANN + 9))


def test_compaction_rewrites_only_fragmented_partitions(spark, new_warehouse):
    table = new_warehouse().setup("dwd").dwd
    for batch in (
        [make_event(), make_event(day=DAY_2)],
        [make_event()],
        [make_event(user=BOB)],
    ):
        table.append(detail(spark, *batch))
    rows_before = table.read().collect()
    unaffected_files = get_file_paths(table, DAY_2)
    assert dict(compaction.compact(table).collect()) == {DAY_1: 3, DAY_2: 1}
    assert len(get_file_paths(table, DAY_1)) == 1
    assert get_file_paths(table, DAY_2) == unaffected_files
    assert_same_rows(table.read().collect(), rows_before)


def test_daily_appends_compact_to_one_file_per_partition(spark, awkward_dir):
    partition_stats_df = materialize(queries.compact_day_partitions(spark, awkward_dir))
    assert_matches_sql(
        partition_stats_df.drop("files_before"), sql.COMPACTED_DAYS, awkward_dir
    )
    assert partition_stats_df.where("files_before < arrival_days").isEmpty()


def test_comparison_counts_duplicates_and_distinguishes_null_from_empty(spark):
    source_df = detail(
        spark,
        make_event(),
        make_event(),
        make_event(day=DAY_2, brand=None),
        make_event(day=DAY_3),
    )
    target_df = detail(
        spark, make_event(), make_event(day=DAY_2, brand=""), make_event(day=DAY_3)
    )
    diff_df = migration.compare_detail(source_df, target_df).select(
        "dt", "differing_rows"
    )
    assert dict(diff_df.collect()) == {DAY_1: 1, DAY_2: 2, DAY_3: 0}
    with pytest.raises(CheckFailed, match="columns differ"):
        migration.compare_detail(
            source_df, target_df.withColumn("price", target_df.price.cast("float"))
        )


def test_migration_fails_if_target_has_extra_partitions(spark, loaded, new_warehouse):
    target = new_warehouse().setup("dwd").dwd
    target.append(detail(spark, make_event(day="2020-01-01")))
    with pytest.raises(CheckFailed, match="differ on 1 days"):
        migration.migrate(loaded.dwd, target)


def test_upsert_of_older_batch_preserves_newer_product_values(spark, new_warehouse):
    product_dim = ProductDimension(new_warehouse())
    product_dim.upsert(detail(spark, make_event(day=DAY_2, brand="", price=7.0)))
    product_dim.upsert(detail(spark, make_event(day=DAY_1, brand="acme", price=9.0)))
    (product,) = product_dim.read().collect()
    assert (product.brand, product.category_id, product.price) == ("acme", None, 7.0)


def test_clustering_sorts_files_into_disjoint_ranges_and_splits_hot_key(
    spark, new_warehouse
):
    rng = random.Random(1)
    user_ids = [rng.randrange(ANN - 500, ANN + 500) for _ in range(2000)] + [ANN] * 2000
    events_df = materialize(
        detail(spark, *(make_event(user=user_id) for user_id in user_ids)).repartition(
            4
        )
    )
    target = new_warehouse().setup("dwd").dwd
    clustering.cluster_by(events_df, target, target_bytes=2048)

    assert_same_rows(target.read().collect(), events_df.collect())
    users_per_file = [
        pq.ParquetFile(path).read()["user_id"].to_pylist()
        for path in get_file_paths(target)
    ]
    assert [
        user_id for file_users in sorted(users_per_file) for user_id in file_users
    ] == sorted(user_ids)
    assert sum(ANN in file_users for file_users in users_per_file) > 1


def test_clustered_archive_has_no_overlapping_files(spark, awkward_dir):
    partition_stats_df = (
        queries.cluster_by_user(spark, awkward_dir)
        .where("file_cnt > 0")
        .drop("file_cnt")
    )
    assert_matches_sql(partition_stats_df, sql.CLUSTERED_DAYS, awkward_dir)


def test_overlap_count_matches_brute_force(spark):
    rng = random.Random(2)
    id_ranges = [sorted(rng.choices(range(6), k=2)) for _ in range(40)]
    schema = schemas.columns(
        dt=schemas.TEXT, min_id=schemas.BIGINT, max_id=schemas.BIGINT
    )
    ranges_df = create_local_dataframe(
        spark, [(DAY_1, *id_range) for id_range in id_ranges], schema
    )
    expected = sum(a[0] < b[1] and b[0] < a[1] for a, b in combinations(id_ranges, 2))
    assert clustering.count_overlapping_file_pairs(ranges_df, "id").collect() == [
        (DAY_1, expected, len(id_ranges))
    ]


def test_z_order_enables_data_skipping_on_either_key(spark, shop_dir):
    events_pdf = datasets.detail_archive(spark, shop_dir).toPandas()
    file_stats_pdf = queries.cluster_by_user_and_product(spark, shop_dir).toPandas()
    assert file_stats_pdf.row_cnt.sum() == len(events_pdf)
    for key in ("user_id", "product_id"):
        min_values, max_values = (
            file_stats_pdf[f"min_{key}"],
            file_stats_pdf[f"max_{key}"],
        )
        lookup_values = events_pdf[key].dropna().drop_duplicates()
        scan_fractions = lookup_values.map(
            lambda x: (min_values.le(x) & max_values.ge(x)).mean()
        )
        assert scan_fractions.min() > 0 and scan_fractions.mean() < 0.35


def test_matching_buckets_join_without_a_shuffle(spark, new_warehouse):
    warehouse = new_warehouse(StorageLayout(detail_buckets=BucketSpec(count=4))).setup(
        "dwd"
    )
    users_table = warehouse.add_table(
        "dwd",
        "users",
        schemas.USER_PROFILES,
        partition_by=None,
        buckets=BucketSpec(count=4),
    )
    warehouse.dwd.overwrite(detail(spark, *STORED_EVENTS))
    users_table.overwrite(make_erasure_request_df(spark, BOB))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summary_df = clustering.build_user_summary(warehouse.dwd, users_table)
        # Exclude the last branch of the plan, which reads hot user keys without bucketing.
        bucketed_plan = "".join(
            line
            for line in get_physical_plan(summary_df).splitlines()
            if line[:4] == "   :"
        )
        assert "SortMergeJoin" in bucketed_plan and "Exchange" not in bucketed_plan
        assert sum(row.event_cnt for row in summary_df.collect()) == 3
    with pytest.raises(ValueError, match="same buckets"):
        clustering.build_user_summary(warehouse.dwd, warehouse.dws)
