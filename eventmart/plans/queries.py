"""Warehouse jobs that each load datasets from a directory into an isolated warehouse.

Each warehouse is created in the shared scratch space, and results are read back from its tables.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, regexp_extract, when

from eventmart import schemas
from eventmart.functions.events import STAGE_USERS
from eventmart.functions.money import purchase_amt, sum_amount
from eventmart.functions.times import date_of
from eventmart.operators.cleaning import clean, to_raw
from eventmart.operators.joins import join_on, side_by_side
from eventmart.operators.summaries import daily_funnel, user_behavior
from eventmart.plans import (
    build,
    clustering,
    compaction,
    erasure,
    expiry,
    late,
    migration,
)
from eventmart.plans.incremental import IncrementalLoader
from eventmart.plans.policies import ErrorPolicy, ParsedFiles, parse_files, stage_files
from eventmart.plans.products import ProductDimension
from eventmart.plans.warehouse import (
    LAYERS,
    ORC_LAYOUT,
    StorageLayout,
    Warehouse,
    create_scratch_warehouse,
)
from eventmart.quality.validation import count_layer_rows, count_layer_rows_by_day
from eventmart.sources import datasets
from eventmart.sources.external import ExternalTable, export_by_day
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.landing import restore_files, create_scratch_landing
from eventmart.sources.scratch import Scratch, materialize
from eventmart.sources.tables import BucketSpec


def _count_rows_by_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("dt").agg(count("*").alias(name))


def _count_layer_rows_by_day(warehouse: Warehouse, *layers: str) -> list[DataFrame]:
    return [
        _count_rows_by_day(warehouse.tables[layer].read(), f"{layer}_rows")
        for layer in layers
    ]


def _aggregate_summary_by_day(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.dws.read()
        .groupBy("dt")
        .agg(count("*").alias("dws_rows"), sum_amount())
    )


def _read_funnel_users(warehouse: Warehouse) -> DataFrame:
    return warehouse.ads.read().select("dt", *STAGE_USERS)


def _get_row_counts_and_funnel(warehouse: Warehouse) -> DataFrame:
    row_counts = count_layer_rows_by_day(warehouse, "ods", "dwd", "dws")
    return join_on(row_counts, warehouse.ads.read(), ["dt"])


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables from landing CSV files and return daily layer row counts and funnel."""
    warehouse = create_scratch_warehouse(spark)
    report = build.run(
        warehouse, create_scratch_landing(datasets.landing_lines(spark, data_dir))
    )
    row_counts = create_local_dataframe(spark, report.day_sizes, build.DAY_SIZES).drop(
        "ads_rows"
    )
    return join_on(row_counts, warehouse.ads.read(), ["dt"])


def warehouse_end_to_end_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with text staging and bucketed ORC, and return the summary layer."""
    warehouse = create_scratch_warehouse(spark, *LAYERS, layout=ORC_LAYOUT)
    landing = create_scratch_landing(datasets.landing_lines(spark, data_dir))
    build.build_layers(warehouse, build.stage(warehouse, landing))
    return warehouse.dws.read()


def warehouse_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, load, reset and tear down a warehouse, and return table states after each step."""
    warehouse = create_scratch_warehouse(spark)

    def load() -> None:
        warehouse.staging.overwrite(datasets.staging_events(spark, data_dir))
        build.build_layers(warehouse, warehouse.staging.read())

    steps = (
        warehouse.setup,
        load,
        warehouse.setup,
        lambda: warehouse.reset(dry_run=True),
        warehouse.reset,
        load,
        lambda: warehouse.teardown(dry_run=True),
        warehouse.teardown,
    )
    states = []
    for step_no, step in enumerate(steps, start=1):
        step()
        existing_layers = [
            layer for layer, table in warehouse.tables.items() if table.exists()
        ]
        row_counts = (
            dict(count_layer_rows(warehouse, *existing_layers).collect())
            if existing_layers
            else {}
        )
        states += [
            (step_no, layer, layer in existing_layers, row_counts.get(layer))
            for layer in LAYERS
        ]
    state_schema = schemas.columns(
        step_no=schemas.INT,
        layer=schemas.TEXT,
        table_exists=schemas.BOOLEAN,
        row_count=schemas.BIGINT,
    )
    return create_local_dataframe(spark, states, state_schema)


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after the detail layer, resume it, and return the final daily metrics."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd", "dws", "ads")
    staged = datasets.staging_events(spark, data_dir)
    build.build_layers(warehouse, staged, load_id="month", up_to="dwd")
    restarted = Warehouse(spark, warehouse.root.path, warehouse.name)
    build.build_layers(restarted, staged, load_id="month")
    row_counts = _count_layer_rows_by_day(restarted, "ods", "dwd", "ads")
    metric_cols = ("ods_rows", "dwd_rows", "dws_rows", "ads_rows", "purchase_amt")
    return side_by_side(*row_counts, _aggregate_summary_by_day(restarted)).select(
        "dt", *metric_cols
    )


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files in place as nine string columns."""
    return create_scratch_landing(datasets.landing_lines(spark, data_dir)).text_fields()


def load_with_error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files under each error policy and return the per-file load reports."""
    landing = create_scratch_landing(datasets.landing_lines(spark, data_dir))

    def stage_and_report(parsed: ParsedFiles, policy: ErrorPolicy) -> DataFrame:
        outcome = stage_files(
            create_scratch_warehouse(spark, "staging"), parsed, policy=policy
        )
        return outcome.files.select(lit(policy.value).alias("policy"), "*")

    with parse_files(landing) as parsed:
        return reduce(
            DataFrame.union,
            [stage_and_report(parsed, policy) for policy in ErrorPolicy],
        )


def load_new_files_once(
    spark: SparkSession, data_dir: str, later_from: str = "events_20191204"
) -> DataFrame:
    """Stage incrementally once before and twice after later files arrive, and return the ledger."""
    lines = datasets.landing_lines(spark, data_dir)
    is_later = col("file_name") >= later_from
    loader = IncrementalLoader(create_scratch_warehouse(spark))
    landing = create_scratch_landing(lines.filter(~is_later))
    loader.stage(landing)
    restore_files(lines.filter(is_later), landing)
    loader.stage(landing)
    loader.stage(landing)
    return loader.ledger.read().select(
        "file_name", "run_no", "loaded_rows", "skipped_rows"
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, later_from: str = "events_20191204"
) -> DataFrame:
    """Load new files into all five tables in three runs and report the days each run changed."""
    lines = datasets.landing_lines(spark, data_dir)
    is_later = col("file_name") >= later_from
    warehouse = create_scratch_warehouse(spark)
    loader = IncrementalLoader(warehouse)
    landing = create_scratch_landing(lines.filter(~is_later))

    def run_load(run_no: int) -> DataFrame:
        days = loader.run(landing)
        row_counts = _count_layer_rows_by_day(warehouse, "ods", "dwd")
        daily_metrics = side_by_side(
            *row_counts,
            _aggregate_summary_by_day(warehouse),
            _read_funnel_users(warehouse),
        )
        output_cols = (
            "dt",
            "ods_rows",
            "dwd_rows",
            "dws_rows",
            *STAGE_USERS,
            "purchase_amt",
        )
        changed = daily_metrics.filter(col("dt").isin(days))
        return materialize(changed.select(lit(run_no).alias("run_no"), *output_cols))

    first_report = run_load(1)
    restore_files(lines.filter(is_later), landing)
    return reduce(DataFrame.union, [first_report, run_load(2), run_load(3)])


def build_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid staged events partitioned by day and return the raw layer."""
    warehouse = create_scratch_warehouse(spark, "ods")
    build.build_ods(warehouse, datasets.staging_events(spark, data_dir))
    return warehouse.ods.read()


def build_dwd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw layer, clean it, and return the detail layer."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd")
    build.build_layers(warehouse, datasets.staging_events(spark, data_dir), up_to="dwd")
    return warehouse.dwd.read()


def build_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the detail archive by user and day and return the summary layer."""
    summary = create_scratch_warehouse(spark, "dws").dws
    summary.overwrite(user_behavior(datasets.detail_archive(spark, data_dir)))
    return summary.read()


def build_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from the archive and return the application layer."""
    funnel = create_scratch_warehouse(spark, "ads").ads
    funnel.overwrite(
        daily_funnel(user_behavior(datasets.detail_archive(spark, data_dir)))
    )
    return funnel.read()


def load_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then the staged month, and return each day's origin and metrics."""
    warehouse = create_scratch_warehouse(spark, "dwd", "dws", "ads")
    build.load_detail(warehouse, datasets.detail_archive(spark, data_dir))
    new_days = build.load_detail(
        warehouse, clean(datasets.staging_events(spark, data_dir))
    )
    origin = (
        when(col("dt").isin(new_days), "staging").otherwise("archive").alias("origin")
    )
    daily_metrics = side_by_side(
        *_count_layer_rows_by_day(warehouse, "dwd", "dws"),
        _read_funnel_users(warehouse),
    )
    return daily_metrics.select("dt", origin, *daily_metrics.columns[1:])


def reload_resent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged month and its re-exports, and return each day's delivery and metrics."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd", "dws", "ads")
    deliveries = build.Deliveries(warehouse)
    deliveries.apply(0, datasets.staging_events(spark, data_dir))
    deliveries.apply_all(datasets.resent_events(spark, data_dir))
    daily_metrics = side_by_side(
        *_count_layer_rows_by_day(warehouse, "ods", "dwd"),
        _aggregate_summary_by_day(warehouse),
    )
    return join_on(deliveries.current(), daily_metrics, ["dt"])


def append_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late events to the raw layer and return daily row counts before and after."""
    warehouse = create_scratch_warehouse(spark, "ods")
    staged = datasets.staging_events(spark, data_dir)
    late_events = datasets.late_events(spark, data_dir)
    build.build_ods(warehouse, staged)
    late.append_raw(warehouse, late_events)
    metrics_after = count("*").alias("rows_after"), count_distinct("user_id").alias(
        "users_after"
    )
    return side_by_side(
        _count_rows_by_day(to_raw(staged), "rows_before"),
        _count_rows_by_day(to_raw(late_events), "rows_added"),
        warehouse.ods.read().groupBy("dt").agg(*metrics_after),
    )


def insert_unseen_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events into the raw layer, skipping duplicates, and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, "ods")
    build.build_ods(warehouse, datasets.staging_events(spark, data_dir))
    return late.insert_new_late_events(warehouse, datasets.late_events(spark, data_dir))


def catch_up_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late events into every layer, skipping duplicates, and return daily metrics."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd", "dws", "ads")
    build.build_layers(warehouse, datasets.staging_events(spark, data_dir))
    late.backfill_late_events(warehouse, datasets.late_events(spark, data_dir))
    return _get_row_counts_and_funnel(warehouse)


def merge_late_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late events into the summary layer and return it with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, "dws")
    late_events = datasets.late_events(spark, data_dir)
    warehouse.dws.overwrite(
        user_behavior(clean(datasets.staging_events(spark, data_dir)))
    )
    late.merge_user_behavior(warehouse, late_events, batch_id="late-events")
    return late.with_merge_action(warehouse, late_events)


def refresh_funnel_after_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the funnel for days with late events and return their old and new metrics."""
    warehouse = create_scratch_warehouse(spark, "dwd", "ads")
    warehouse.dwd.overwrite(clean(datasets.staging_events(spark, data_dir)))
    warehouse.ads.overwrite(daily_funnel(user_behavior(warehouse.dwd.read())))
    return late.refresh_funnel(
        warehouse, datasets.late_events(spark, data_dir), "late-events"
    )


def erase_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to the stored archive and return the resulting daily metrics."""
    warehouse = create_scratch_warehouse(spark, "dwd", "dws", "ads")
    build.load_detail(warehouse, datasets.detail_archive(spark, data_dir))
    erasure_report = erasure.erase_users(
        warehouse, datasets.user_profiles(spark, data_dir)
    )
    return side_by_side(
        erasure_report,
        *_count_layer_rows_by_day(warehouse, "dwd", "dws"),
        _read_funnel_users(warehouse),
    )


def expire_old_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 10, 1)
) -> DataFrame:
    """Move expired detail partitions to a cold table and return each day's status and metrics."""
    warehouse = create_scratch_warehouse(spark, "dwd", "dws", "ads")
    days = build.load_detail(warehouse, datasets.detail_archive(spark, data_dir))
    cold_counts = _count_rows_by_day(
        expiry.archive_expired_partitions(warehouse, cutoff).read(), "cold_rows"
    )
    statuses = [(day, expiry.get_retention_status(day, cutoff)) for day in days]
    return join_on(
        create_local_dataframe(
            spark, statuses, schemas.columns(dt=schemas.TEXT, status=schemas.TEXT)
        ),
        side_by_side(
            *_count_layer_rows_by_day(warehouse, "dwd"),
            cold_counts,
            _aggregate_summary_by_day(warehouse),
        ),
        ["dt"],
    )


def migrate_orc_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive from bucketed ORC to plain Parquet and return the daily comparison."""
    source = create_scratch_warehouse(spark, "dwd", layout=ORC_LAYOUT).dwd
    source.overwrite(datasets.detail_archive(spark, data_dir))
    return migration.migrate(source, create_scratch_warehouse(spark, "dwd").dwd)


def remove_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the archive and return daily metrics before and after."""
    target = create_scratch_warehouse(spark, "dwd").dwd
    return migration.copy_deduplicated(datasets.detail_archive(spark, data_dir), target)


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, second_batch_from: str = "2019-10-01"
) -> DataFrame:
    """Upsert the archive into the product dimension in two batches and return the dimension."""
    detail = datasets.detail_archive(spark, data_dir)
    products = ProductDimension(create_scratch_warehouse(spark))
    products.upsert(detail.filter(col("dt") < second_batch_from))
    products.upsert(detail.filter(col("dt") >= second_batch_from))
    return products.read()


def register_external_partitions(
    spark: SparkSession, data_dir: str, later_from: str = "2019-10-01"
) -> DataFrame:
    """Register an external table and report which partition discovery pass found each day."""
    detail = datasets.detail_archive(spark, data_dir)
    folder = Scratch(spark, "export").folder
    database = create_scratch_warehouse(spark).create_database("dwd")
    table = ExternalTable(f"{database}.dwd_events_external", schemas.DWD, folder, "orc")
    export_by_day(detail.filter(col("dt") < later_from), folder, "orc")
    table.register()
    initial_partitions = table.discover()
    export_by_day(detail.filter(col("dt") >= later_from), folder, "orc")
    table.discover()
    discovery_pass = (
        when(col("dt").isin(initial_partitions), 1).otherwise(2).alias("found_in")
    )
    return (
        table.read()
        .groupBy("dt", discovery_pass)
        .agg(count("*").alias("row_cnt"), purchase_amt())
    )


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late events by arrival day, compact the partitions, and return daily file counts."""
    schema = schemas.columns(schemas.LATE_EVENTS, dt=schemas.TEXT)
    table = create_scratch_warehouse(spark).add_table("ods", "ods_events_late", schema)
    compaction.append_by_arrival(table, to_raw(datasets.late_events(spark, data_dir)))
    before = compaction.compact(table)
    after = (
        compaction.with_file_metadata(table.read())
        .groupBy("dt")
        .agg(
            count("*").alias("row_cnt"),
            count_distinct("user_id").alias("user_cnt"),
            count_distinct(date_of("received_at")).alias("arrival_days"),
            count_distinct("file").alias("files_after"),
        )
    )
    metric_cols = ("row_cnt", "user_cnt", "arrival_days", "files_before", "files_after")
    return side_by_side(after, before).select("dt", *metric_cols)


def cluster_by_user(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Cluster the archive by user within each day and return daily file layout statistics."""
    target = create_scratch_warehouse(spark, "dwd").dwd
    clustering.cluster_by(
        datasets.detail_archive(spark, data_dir), target, "user_id", target_bytes
    )
    daily_metrics = (
        target.read()
        .groupBy("dt")
        .agg(
            count("*").alias("row_cnt"),
            count_distinct("user_id").alias("user_cnt"),
            F.min("user_id").alias("min_user_id"),
            F.max("user_id").alias("max_user_id"),
        )
    )
    key_ranges = clustering.get_file_key_ranges(target, ["user_id"])
    return side_by_side(
        daily_metrics, clustering.count_overlapping_file_pairs(key_ranges, "user_id")
    )


def cluster_by_user_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the archive for lookups across all days and return each file's key ranges."""
    keys = ("user_id", "product_id")
    target = create_scratch_warehouse(spark).add_table(
        "dwd", "dwd_events_lookup", schemas.DWD, partition_by=None
    )
    detail = datasets.detail_archive(spark, data_dir)
    clustering.cluster_in_z_order(detail, target, keys, min_files=64)
    file_no = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).cast("int")
    key_ranges = clustering.get_file_key_ranges(target, keys)
    return key_ranges.select(file_no.alias("file_no"), *key_ranges.columns[1:])


def bucketed_user_join(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Bucket events and profiles identically by user and return each registered user's totals."""
    bucket_spec = BucketSpec("user_id", buckets)
    warehouse = create_scratch_warehouse(
        spark, "dwd", layout=StorageLayout(detail_buckets=bucket_spec)
    )
    profiles = warehouse.add_table(
        "dwd", "dim_user", schemas.USER_PROFILES, partition_by=None, buckets=bucket_spec
    )
    warehouse.dwd.overwrite(datasets.detail_archive(spark, data_dir))
    profiles.overwrite(datasets.user_profiles(spark, data_dir))
    return clustering.build_user_summary(warehouse.dwd, profiles)
