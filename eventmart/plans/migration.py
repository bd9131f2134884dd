"""Migrate the detail layer to another format with reconciliation, or write a deduplicated copy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from eventmart.errors import CheckFailed
from eventmart.functions.events import is_purchase
from eventmart.functions.money import from_cents, to_cents, purchase_amt, sum_amount
from eventmart.operators.joins import join_on, side_by_side
from eventmart.session import session_settings
from eventmart.sources.scratch import Scratch, materialize
from eventmart.sources.tables import Table, as_arranged, balanced_scan_settings

_USER_DAY_KEYS = ("dt", "user_id")
# Each task keeps one writer open per day partition, up to this limit, instead of sorting its rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _sum_purchase_amount(count_col: str) -> Column:
    """Sum the purchase amount over distinct rows, weighted by the event count in `count_col`."""
    total_cents = F.sum(when(is_purchase(), to_cents("price") * col(count_col)))
    return from_cents(coalesce(total_cents, lit(0)))


def _aggregate_user_days(df: DataFrame) -> DataFrame:
    return df.groupBy(*_USER_DAY_KEYS).agg(
        F.sum("copies").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max("category_id").alias("max_category_id"),
        _sum_purchase_amount("copies").alias("purchase_amt"),
    )


def _is_skewed_user_day(user_days: DataFrame, num_partitions: int) -> Column:
    """Build a predicate for the few user-days that each exceed half the average partition size."""
    ((total_events,),) = user_days.agg(coalesce(F.sum("events"), lit(0))).collect()
    key_hash = xxhash64(*_USER_DAY_KEYS)
    skewed_keys = user_days.filter(
        col("events") > total_events / (2 * num_partitions)
    ).select(key_hash)
    return key_hash.isin([value for (value,) in skewed_keys.collect()])


def _find_unmatched_rows(signed_rows: DataFrame, user_days: DataFrame) -> DataFrame:
    """Return the distinct rows whose signed `copies` do not sum to zero, with the net count.

    Events of the same user-day are similar, so they compress far better when shuffled together.
    Skewed user-days are instead pre-aggregated and partitioned by all columns.
    """
    columns = signed_rows.drop("copies").columns

    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(F.sum("copies").alias("copies"))

    # Each task gets half the rows of an input split, regardless of table size.
    num_partitions = 2 * max(signed_rows.rdd.getNumPartitions(), 1)
    is_skewed = _is_skewed_user_day(user_days, num_partitions)
    non_skewed = signed_rows.filter(~is_skewed).repartition(
        num_partitions, *_USER_DAY_KEYS
    )
    return (
        sum_copies(non_skewed)
        .union(sum_copies(signed_rows.filter(is_skewed)))
        .filter("copies <> 0")
    )


def compare_detail(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two detail tables and return daily row counts, mismatch counts and target metrics.

    Identical rows from both tables are aggregated together, so duplicates are matched one to one,
    the comparison is null-safe, and a heavily duplicated row is shuffled only once per task.
    """
    if source.dtypes != target.dtypes:
        raise CheckFailed(f"columns differ: {source.dtypes} against {target.dtypes}")
    signed_source = source.withColumn("copies", lit(-1))
    signed_target = target.withColumn("copies", lit(1))
    user_days = materialize(_aggregate_user_days(signed_target))
    target_metrics = user_days.groupBy("dt").agg(
        F.sum("events").alias("target_rows"),
        count("user_id").alias("user_cnt"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("max_category_id").alias("max_category_id"),
        sum_amount(),
    )
    differences = (
        _find_unmatched_rows(signed_source.union(signed_target), user_days)
        .groupBy("dt")
        .agg(
            F.sum("copies").alias("surplus"),
            F.sum(F.abs("copies")).alias("differing_rows"),
        )
    )
    zero_fill_cols = (
        "target_rows",
        "surplus",
        "differing_rows",
        "user_cnt",
        "purchase_amt",
    )
    daily_metrics = join_on(target_metrics, differences, ["dt"], "full")
    return daily_metrics.withColumns(
        {name: coalesce(name, lit(0)) for name in zero_fill_cols}
    ).select(
        "dt",
        (col("target_rows") - col("surplus")).alias("source_rows"),
        "target_rows",
        "differing_rows",
        "user_cnt",
        "first_ts",
        "last_ts",
        "max_category_id",
        "purchase_amt",
    )


def _copy_table(source: Table, target: Table) -> None:
    """Copy a table, shuffling only if the target is bucketed or has a different partition key."""
    if target.buckets or target.partition_by != source.partition_by:
        target.overwrite(source.read())
    else:
        with session_settings(source.spark, _CONCURRENT_WRITER_CONF):
            target.overwrite(source.read(), as_arranged)


def migrate(source: Table, target: Table) -> DataFrame:
    """Copy one detail table into another, then read both back and reconcile them.

    Returns the comparison report, or raises `CheckFailed` with it if any day differs.
    """
    with balanced_scan_settings(source.spark):
        _copy_table(source, target)
        report = materialize(compare_detail(source.read(), target.read()))
    if num_mismatched_days := report.filter(col("differing_rows") > 0).count():
        raise CheckFailed(
            f"{source.name} and {target.name} differ on {num_mismatched_days} days",
            report,
        )
    return report


def copy_deduplicated(detail: DataFrame, target: Table) -> DataFrame:
    """Write deduplicated rows to `target` and return daily metrics before and after."""
    with Scratch(detail.sparkSession, "distinct") as scratch:
        deduplicated = scratch.store(
            detail.groupBy(*detail.columns).agg(count("*").alias("copies"))
        )
        days = target.overwrite(deduplicated)
        before = materialize(
            deduplicated.groupBy("dt").agg(
                F.sum("copies").alias("rows_before"),
                F.max("copies").alias("max_copies"),
                _sum_purchase_amount("copies").alias("amt_before"),
            )
        )
    after = target.read(days).groupBy("dt")
    after = after.agg(count("*").alias("rows_after"), purchase_amt().alias("amt_after"))
    metric_cols = ("rows_before", "rows_after", "max_copies", "amt_before", "amt_after")
    return side_by_side(before, after).select("dt", *metric_cols)
