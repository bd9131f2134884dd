"""Catalog tables and their three write modes.

* `append` adds rows without modifying existing files.
* `overwrite` replaces the partitions present in the new rows.
* `rewrite` does the same for rows that were computed from the table itself.

Each stages its files, records the change in the table's journal, and then moves the files into
place. Reads fail until the commit completes, and the next write completes an interrupted commit.
A table supports one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import IntegralType, StructType

from eventmart.errors import UnfinishedChange
from eventmart.session import session_settings
from eventmart.sources import ddl
from eventmart.sources.files import Location, move_all
from eventmart.sources.journal import Journal
from eventmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Controls how rows are distributed across write tasks, and therefore across output files.
DataFrameTransform = Callable[[DataFrame], DataFrame]
# Validates the staged data while the old files are still in place; raising aborts the change.
DataFrameCheck = Callable[[DataFrame], None]


def as_arranged(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, avoiding a shuffle when they are already clustered by partition."""
    return rows


def _stringify_partitions(partitions: Iterable) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the Spark settings for a single write."""
    settings = {
        # Opening a file has a fixed cost regardless of its size, so a small write to many
        # partitions should not be coalesced into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        # Reusing an attempt ID would also commit the files left behind by a killed write.
        "mapreduce.job.application.attempt.id": str(uuid4().int % 2**31),
    }
    return session_settings(spark, settings)


def balanced_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that spreads scans of a skewed user or day across many tasks."""
    settings = {
        # A bucketed scan uses one task per bucket, regardless of bucket size.
        "spark.sql.sources.bucketing.enabled": "false",
        # At the default 4 MB, small files fill most tasks and the largest are packed into one.
        "spark.sql.files.openCostInBytes": "512k",
    }
    return session_settings(spark, settings)


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing settings, which let joins and aggregations on `key` avoid a shuffle."""

    key: str = "user_id"
    count: int = 8


@dataclass(frozen=True)
class Table:
    """A managed table. Its `home` folder contains the data files, under `data/`, and a journal."""

    name: str
    schema: StructType
    home: Location
    partition_by: str | None = "dt"
    format: str = "parquet"
    compression: str = "snappy"
    buckets: BucketSpec | None = None

    @property
    def spark(self) -> SparkSession:
        return self.home.spark

    @property
    def data(self) -> Location:
        return self.home / "data"

    @property
    def journal(self) -> Journal:
        return Journal(self.home / "journal")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table if it does not exist, registering any data already under `home`.

        Spark cannot create a managed table over existing files, so the location is set in a
        second step. This lets a warehouse outlive a session that had no persistent metastore.
        """
        if self.exists():
            return
        # As a table option, dynamic partition overwrite applies regardless of the session config.
        options = {"compression": self.compression, "partitionOverwriteMode": "dynamic"}
        create_sql = ddl.create_table_sql(
            self.name, self.schema, self.format, options, self.partition_by
        )
        if self.buckets:
            key, count = self.buckets.key, self.buckets.count
            create_sql += (
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {count} BUCKETS"
            )
        has_existing_data = self.data.exists()
        self.data.make_folder()
        self.spark.sql(create_sql)
        self.point_at_data()
        if has_existing_data and self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def point_at_data(self) -> None:
        """Set the table's catalog location to its `data` folder."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {ddl.quote_literal(self.data.path)}"
        )

    def require_settled(self) -> None:
        """Raise if a change is in progress or was interrupted.

        A reader cannot tell which, so it must not run recovery: a writer may still be active.
        """
        if self.journal.pending():
            raise UnfinishedChange(
                f"{self.name} has an unfinished change; wait for its writer, or else recover it"
            )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only those folders are listed and scanned."""
        self.require_settled()
        rows = self.spark.table(self.name)
        if partitions is None:
            return rows
        requested = set(partitions)
        column = col(self.partition_by)
        partition_filter = column.isin(sorted(requested - {None}))
        return rows.filter(
            partition_filter | column.isNull()
            if None in requested
            else partition_filter
        )

    def read_files(self) -> DataFrame:
        """Read the data files directly, in regular splits, bypassing the catalog and bucketing."""
        self.require_settled()
        return self._reader().load(self.data.path, recursiveFileLookup=True)

    def read_every_copy(self) -> DataFrame:
        """Like `read_files`, but include staged files left behind by interrupted rewrites."""
        lookup_options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*.{self.format}",
        }
        return self._reader().load(self.home.path, **lookup_options)

    def partitions(self) -> list[str | None]:
        return ddl.list_partitions(self.spark, self.name)

    def append(
        self,
        rows: DataFrame,
        arrange: DataFrameTransform | None = None,
        change_id: str | None = None,
        check: DataFrameCheck | None = None,
    ) -> list:
        """Append rows and return the partitions written. Idempotent for a given `change_id`."""
        self.recover()
        manifest = self._applied(change_id) or self._change(
            rows, arrange, change_id, check, adds=True
        )
        return self._written(manifest)

    def overwrite(
        self,
        rows: DataFrame,
        arrange: DataFrameTransform | None = None,
        check: DataFrameCheck | None = None,
    ) -> list:
        """Replace the partitions present in `rows` and return them.

        An unpartitioned table is replaced entirely.
        """
        self.recover()
        return self._written(self._change(rows, arrange, None, check))

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Iterable = (),
        change_id: str | None = None,
        arrange: DataFrameTransform | None = None,
        check: DataFrameCheck | None = None,
    ) -> None:
        """Replace existing rows with rows derived from them, without data loss if interrupted.

        Call `recover` before reading the table to compute `rows`. Any of `partitions` that ends
        up empty is dropped.
        """
        self.require_settled()
        self._change(rows, arrange, change_id, check, replaced=partitions)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> list:
        """Upsert by replacing the partitions in `changes` with `combine(existing, changes)`.

        Return those partitions, even if `change_id` was already applied and the merge is skipped.
        """
        self.recover()
        if manifest := self._applied(change_id):
            return manifest["partitions"]
        with Scratch(self.spark, "merge") as scratch:
            changes, affected_partitions = scratch.store_with_values(
                changes, self.partition_by
            )
            if affected_partitions:
                self.rewrite(
                    combine(self.read(affected_partitions), changes),
                    affected_partitions,
                    change_id,
                )
        return affected_partitions

    def recover(self) -> None:
        """Complete any interrupted change. Must run before newer writes, or it would undo them."""
        for change_id, manifest in self.journal.pending().items():
            self._publish(change_id, manifest)
            log.warning("completed a stopped change of %s", self.name)

    def adopt_partitions(self, partitions: Collection) -> None:
        """Register the given partitions that exist on disk, in case a failed write did not."""
        self._add_partitions(self._on_disk() & _stringify_partitions(partitions))

    def drop_partitions(self, partitions: Collection) -> None:
        """Drop the partitions and their data, ignoring any that do not exist."""
        if specs := ddl.format_partition_specs(self.partition_by, partitions):
            self.adopt_partitions(partitions)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)} PURGE"
            )

    def truncate(self) -> None:
        """Truncate the table and reset its journal, so past changes no longer count as applied."""
        self.journal.start_afresh()
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).schema(self.schema)

    def _arranged(
        self, rows: DataFrame, arrange: DataFrameTransform | None
    ) -> DataFrame:
        typed_columns = (col(field.name).cast(field.dataType) for field in self.schema)
        return (arrange or self._gather)(rows).select(*typed_columns)

    def _gather(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition and bucket. The rebalance hint splits large partitions."""
        keys = [self.partition_by] if self.partition_by else []
        if self.buckets:
            rows = rows.withColumn(
                "_bucket", pmod(F.hash(self.buckets.key), self.buckets.count)
            )
            keys.append("_bucket")
        return rows.hint("rebalance", *keys) if keys else rows

    def _on_disk(self) -> set[str | None]:
        return {ddl.partition_value(folder.name) for folder in self.data.children()}

    def _applied(self, change_id: str | None) -> dict | None:
        if change_id and (manifest := self.journal.finished(change_id)):
            log.info("%s already holds change %s", self.name, change_id)
            return manifest
        return None

    def _written(self, manifest: dict) -> list:
        """Return the partitions that a change wrote to."""
        if not self.partition_by:
            return []
        parse = (
            int
            if isinstance(self.schema[self.partition_by].dataType, IntegralType)
            else str
        )
        return [
            value and parse(value)
            for value in map(ddl.partition_value, manifest["saved"])
        ]

    def _change(
        self,
        rows: DataFrame,
        arrange: DataFrameTransform | None,
        change_id: str | None,
        check: DataFrameCheck | None,
        replaced: Iterable = (),
        adds: bool = False,
    ) -> dict:
        staging = Scratch(self.spark, "change", self.home)
        change_id = change_id or uuid4().hex
        try:
            self._write_aside(self._arranged(rows, arrange), staging.folder)
            if check:
                check(self._reader().load(staging.folder.path))
        except BaseException:
            staging.remove()
            raise
        manifest = {
            "saved_in": staging.folder.name,
            "saved": [entry.name for entry in staging.folder.children()],
            "partitions": list(replaced),
            "adds": adds,
        }
        self.journal.begin(change_id, manifest)
        self._publish(change_id, manifest)
        staging.remove()
        return manifest

    def _write_aside(self, rows: DataFrame, folder: Location) -> None:
        """Write rows to a staging folder using the table's file layout."""
        writer = rows.write.format(self.format).option("compression", self.compression)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        with write_settings(rows.sparkSession):
            if self.buckets:
                # Bucketing requires a table. This one is external, so dropping it keeps its files.
                temp_table = f"{self.name}_{uuid4().hex}"
                key = self.buckets.key
                writer = writer.bucketBy(self.buckets.count, key).sortBy(key)
                writer.saveAsTable(temp_table, path=folder.path)
                self.spark.sql(f"DROP TABLE {temp_table}")
            else:
                writer.save(folder.path)

    def _publish(self, change_id: str, manifest: dict) -> None:
        """Move staged entries into the table. Any missing ones were moved by an interrupted run."""
        staged_entries = (self.home / manifest["saved_in"]).children()
        data_folder = self.data
        if not manifest.get("adds"):
            self._make_room(staged_entries, manifest)
        existing_names = {entry.name for entry in data_folder.children()}
        moves = []
        for entry in staged_entries:
            if entry.name in existing_names:
                moves += [
                    (file, data_folder / entry.name / file.name)
                    for file in entry.children()
                ]
            else:
                moves.append((entry, data_folder / entry.name))
        move_all(moves)
        self._add_partitions(self._written(manifest))
        self.spark.catalog.refreshTable(self.name)
        self.journal.finish(change_id)

    def _make_room(self, staged_entries: list[Location], manifest: dict) -> None:
        if self.partition_by:
            to_replace = {
                ddl.partition_value(folder.name) for folder in staged_entries
            } & self._on_disk()
            emptied = _stringify_partitions(
                manifest["partitions"]
            ) - _stringify_partitions(self._written(manifest))
            self.drop_partitions(to_replace | emptied)
        elif len(staged_entries) == len(manifest["saved"]) and self.data.children():
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _add_partitions(self, partitions: Iterable) -> None:
        if specs := ddl.format_partition_specs(self.partition_by, partitions):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
