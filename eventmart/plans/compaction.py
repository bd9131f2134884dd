"""Compact the small files that appends create in a table's date partitions."""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    count,
    element_at,
    floor,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)

from eventmart.errors import CheckFailed
from eventmart.functions.times import date_of
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _repartition_by_group(
    df: DataFrame, group: Column, task_counts: dict, slot: Column
) -> DataFrame:
    """Split each group by `slot` across `task_counts[group]` dedicated tasks, and hence files."""
    group_index = array_position(lit(list(task_counts)), group).cast("int")
    offset = element_at(lit([0, *accumulate(task_counts.values())]), group_index)
    partition_id = offset + pmod(
        slot, element_at(lit(list(task_counts.values())), group_index)
    )
    return df.repartitionById(sum(task_counts.values()), partition_id.cast("int"))


def append_by_arrival(
    table: Table, events: DataFrame, rows_per_task: int = 1_000_000
) -> None:
    """Backfill several daily appends in one job, writing separate files per `received_at` date."""
    arrival_day = unix_date(date_of("received_at"))
    task_counts_df = events.groupBy(arrival_day).agg(ceil(count("*") / rows_per_task))
    if task_counts := dict(task_counts_df.collect()):
        # The input partition id is stable across task retries.
        events = events.withColumn("_slot", spark_partition_id())
        table.append(
            events,
            lambda df: _repartition_by_group(
                df, arrival_day, task_counts, col("_slot")
            ),
        )


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path (`file`) and file size (`file_bytes`) to a file scan."""
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_bytes",
    )
    return scan_df.selectExpr("*", *metadata_exprs)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the date partitions whose average file size is below half of `target_bytes`.

    Input files are bin-packed into files of about `target_bytes`, so a large partition is rewritten
    by many tasks. The originals are removed only after the new files are written and their row
    counts verified. Returns each day's original file count as `files_before`.
    """
    table.recover()
    file_bytes = col("file_bytes")
    byte_offset = (
        F.sum(file_bytes).over(Window.partitionBy("dt").orderBy("file")) - file_bytes
    )
    file_stats = materialize(
        with_file_metadata(table.read())
        .groupBy("dt", "file", "file_bytes")
        .count()
        .withColumn("_slot", floor(byte_offset / target_bytes))
    )
    partition_stats = file_stats.groupBy("dt").agg(
        count("*").alias("files_before"),
        avg(file_bytes).alias("mean_bytes"),
        F.sum("count").alias("row_cnt"),
        (F.max("_slot") + 1).alias("slots"),
    )
    needs_compaction = (col("files_before") > 1) & (
        col("mean_bytes") < target_bytes / 2
    )
    days_to_compact = partition_stats.filter(
        needs_compaction & col("dt").isNotNull()
    ).collect()
    log.info("%s: %d days to compact", table.name, len(days_to_compact))

    def check_row_counts(compacted_df: DataFrame) -> None:
        if dict(compacted_df.groupBy("dt").count().collect()) != {
            d.dt: d.row_cnt for d in days_to_compact
        }:
            raise CheckFailed(f"compacting {table.name} would change its row counts")

    if task_counts := {day.dt: day.slots for day in days_to_compact}:
        source_df = with_file_metadata(table.read(task_counts)).join(
            file_stats.select("file", "_slot"), "file"
        )
        table.rewrite(
            source_df.drop("file", "file_bytes"),
            task_counts,
            arrange=lambda df: _repartition_by_group(
                df, col("dt"), task_counts, col("_slot")
            ),
            check=check_row_counts,
        )
    return partition_stats.select("dt", "files_before")
