"""Optimize the detail layer's file layout for reads by sorting by user, Z-ordering or bucketing.

Parquet and ORC store min/max statistics for each column in each file. Narrower ranges let a lookup
skip more files.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    posexplode,
    shiftleft,
    spark_partition_id,
)

from eventmart.functions.events import is_purchase
from eventmart.functions.money import purchase_amt
from eventmart.operators.skew import hot_keys
from eventmart.plans.compaction import TARGET_FILE_BYTES, with_file_metadata
from eventmart.sources.tables import Table, as_arranged


def _estimate_file_count(scan_df: DataFrame, target_bytes: int, min_files: int) -> int:
    file_sizes = with_file_metadata(scan_df).select("file", "file_bytes").distinct()
    (total_bytes,) = file_sizes.agg(F.sum("file_bytes")).first()
    return max(math.ceil((total_bytes or 0) / target_bytes), min_files)


def _write_range_partitioned(
    df: DataFrame, target: Table, sort_cols: Sequence[str], num_files: int
) -> None:
    """Write files range-partitioned by `sort_cols`, within the target's partitions if any."""
    sort_cols = (
        [target.partition_by, *sort_cols] if target.partition_by else list(sort_cols)
    )
    # The input partition id is a tie-breaker that lets rows with equal sort keys span files.
    partitioned = df.withColumn("_origin", spark_partition_id())
    partitioned = partitioned.repartitionByRange(num_files, *sort_cols, "_origin")
    target.overwrite(partitioned.sortWithinPartitions(*sort_cols), as_arranged)


def cluster_by(
    scan_df: DataFrame,
    target: Table,
    key: str = "user_id",
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write a file scan of events to `target`, range-partitioned by `key` within each day."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    _write_range_partitioned(
        scan_df,
        target,
        [key, "event_ts"],
        _estimate_file_count(scan_df, target_bytes, parallelism),
    )


def interleave_bits(columns: Sequence[Column], bits: int) -> Column:
    """Compute the Z-order value (Morton code) of integer columns that are each `bits` bits wide."""
    return sum(
        shiftleft(getbit(column, lit(bit)).cast("long"), bit * len(columns) + index)
        for index, column in enumerate(columns)
        for bit in range(bits)
    )


def cluster_in_z_order(
    scan_df: DataFrame,
    target: Table,
    keys: Sequence[str] = ("user_id", "product_id"),
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    bits: int = 10,
) -> None:
    """Write a file scan of events in Z-order, giving each file a narrow range of each numeric key.

    Ids are sparse and skewed, so interleaving their raw bits would cluster poorly. Each key is
    mapped to a quantile rank of `bits` bits instead, which gives all keys equal weight.
    """
    num_ranks = 1 << bits
    probabilities = [rank / num_ranks for rank in range(1, num_ranks)]
    quantiles = scan_df.approxQuantile(list(keys), probabilities, 0.5 / num_ranks)
    df, rank_cols = scan_df, []
    for key, boundaries in zip(keys, quantiles):
        # A hot key appears as several quantile boundaries and gets the highest of their ranks.
        rank_by_boundary = {
            boundary: rank for rank, boundary in enumerate(boundaries or [0.0], start=1)
        }
        splits = [-math.inf, *rank_by_boundary, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_value", outputCol=f"_step_{key}"
        )
        df = bucketizer.transform(
            df.withColumn("_value", coalesce(key, lit(-math.inf)))
        )
        rank_by_bucket = expr(
            f"array(0, {', '.join(map(str, rank_by_boundary.values()))})"
        )
        rank_cols.append(rank_by_bucket[col(f"_step_{key}").cast("int")])
    df = df.withColumn("_z", interleave_bits(rank_cols, bits))
    _write_range_partitioned(
        df,
        target,
        ["_z", *keys],
        _estimate_file_count(scan_df, target_bytes, min_files),
    )


def get_file_key_ranges(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return one row per data file with its `row_cnt` and each key's `min_<key>`/`max_<key>`."""
    group_cols = [table.partition_by, "file"] if table.partition_by else ["file"]
    bounds = (
        agg_func(key).alias(f"{prefix}_{key}")
        for key in keys
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    return (
        with_file_metadata(table.read())
        .groupBy(*group_cols)
        .agg(count("*").alias("row_cnt"), *bounds)
    )


def count_overlapping_file_pairs(ranges: DataFrame, key: str) -> DataFrame:
    """Count file pairs with overlapping `key` ranges per day, given `get_file_key_ranges` output.

    Two files overlap if each one's minimum is strictly below the other's maximum. A sweep line over
    the endpoints counts the disjoint pairs, which are subtracted from the total.
    """
    min_key = col(f"min_{key}")
    max_key = col(f"max_{key}")
    start_cnt = col("starts")
    point_cnt = col("points")
    cumulative_ends = F.sum("ends").over(Window.partitionBy("dt").orderBy("at"))
    # Single-value files start and end at the same point, so exclude self-pairs and double counts.
    disjoint_pairs = start_cnt * cumulative_ends - point_cnt * (point_cnt + 1) / 2
    file_cnt = F.sum(start_cnt)
    overlapping_pairs = (file_cnt * (file_cnt - 1) / 2 - F.sum("apart")).cast("long")
    return (
        ranges.select(
            "dt",
            (min_key == max_key).alias("point"),
            posexplode(array(min_key, max_key)),
        )
        .groupBy("dt", col("col").alias("at"))
        .agg(
            count_if(col("pos") == 0).alias("starts"),
            count_if(col("pos") == 1).alias("ends"),
            count_if(col("point") & (col("pos") == 0)).alias("points"),
        )
        .withColumn("apart", disjoint_pairs)
        .groupBy("dt")
        .agg(overlapping_pairs.alias("overlapping_pairs"), file_cnt.alias("file_cnt"))
    )


def build_user_summary(events: Table, profiles: Table) -> DataFrame:
    """Return registered users' profiles and event totals from two identically bucketed tables.

    Matching buckets are joined and aggregated without a shuffle. A bucket cannot be split across
    tasks, so hot users are filtered out and read with a separate, non-bucketed scan. There are
    fewer than twice as many hot users as buckets, which bounds the broadcast size.
    """
    if not events.buckets or events.buckets != profiles.buckets:
        raise ValueError(f"{events.name} and {profiles.name} need the same buckets")

    def aggregate_by_user(events_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
        joined = events_df.join(profiles_df, "user_id")
        return joined.groupBy("user_id", "region", "channel").agg(
            count("*").alias("event_cnt"),
            count_if(is_purchase()).alias("purchase_cnt"),
            purchase_amt(),
            count_if(col("event_ts") < col("signup_ts")).alias("events_before_signup"),
        )

    unbucketed_df = events.read_files()
    is_hot = hot_keys(unbucketed_df, "user_id", events.buckets.count)
    regular_totals = aggregate_by_user(events.read().filter(~is_hot), profiles.read())
    hot_totals = aggregate_by_user(
        unbucketed_df.filter(is_hot), broadcast(profiles.read().filter(is_hot))
    )
    return regular_totals.union(hot_totals)
