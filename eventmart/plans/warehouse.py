"""The five warehouse tables and their lifecycle: setup, reset and teardown.

staging -> ODS (valid raw events) -> DWD (clean detail) -> DWS (user-days) -> ADS (funnel)
"""

import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.operators.cleaning import Validity
from eventmart.sources import ddl
from eventmart.sources.files import Location
from eventmart.sources.journal import Journal
from eventmart.sources.landing import LandingFolder
from eventmart.sources.scratch import Scratch, at_scope_exit
from eventmart.sources.tables import BucketSpec, Table

log = logging.getLogger(__name__)

LAYERS = ("staging", "ods", "dwd", "dws", "ads")


@dataclass(frozen=True)
class StorageLayout:
    """Table storage options. All layouts produce the same results from the same staged rows."""

    format: str = "parquet"
    database_per_layer: bool = True
    detail_buckets: BucketSpec | None = None
    # If true, staging is an external text table over the landing files instead of a typed copy.
    text_staging: bool = False


PARQUET_LAYOUT = StorageLayout()
ORC_LAYOUT = StorageLayout(
    "orc", database_per_layer=False, detail_buckets=BucketSpec(), text_staging=True
)


class Warehouse:
    """The tables of one warehouse, stored under `root` in databases prefixed with `name`.

    A database with a matching name but a different location is not owned by this warehouse, and
    every method refuses to operate on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "shop",
        layout: StorageLayout = PARQUET_LAYOUT,
        validity: Validity = Validity(),
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a lower-case SQL identifier")
        self.spark = spark
        self.name = name
        self.layout = layout
        self.validity = validity
        self.root = Location(spark, root).qualified()
        self.staging = self._table(
            "ods", "ods_events_staging", schemas.STAGING, partition_by=None
        )
        self.ods = self._table("ods", "ods_events_raw", schemas.ODS)
        self.dwd = self._table(
            "dwd", "dwd_events_clean", schemas.DWD, buckets=layout.detail_buckets
        )
        self.dws = self._table("dws", "dws_user_behavior", schemas.DWS)
        self.ads = self._table("ads", "ads_funnel_daily", schemas.ADS)
        self.tables = dict(
            zip(LAYERS, (self.staging, self.ods, self.dwd, self.dws, self.ads))
        )

    def database(self, layer: str) -> str:
        """Return the layer's database name. Staging shares the ODS database."""
        if not self.layout.database_per_layer:
            return self.name
        return f"{self.name}_{'ods' if layer == 'staging' else layer}"

    def setup(self, *layers: str) -> "Warehouse":
        """Create the given layers (default: all five) if missing, preserving existing data."""
        for layer in layers or LAYERS:
            self.create_database(layer)
            if layer == "staging" and self.layout.text_staging:
                self.staging.data.make_folder()
                empty_landing = LandingFolder(self.spark, self.staging.data.path)
                empty_landing.as_table(self.staging.name).register()
            else:
                self.tables[layer].create()
        return self

    def stored_layers(self) -> list[str]:
        """Return the layers created under the root by this or an earlier session."""
        return [layer for layer, table in self.tables.items() if table.data.exists()]

    def stored_tables(self) -> list[Table]:
        """Return the stored layer tables and job-added tables, excluding external text staging."""
        external_layer = "staging" if self.layout.text_staging else None
        tables = [
            self.tables[layer]
            for layer in self.stored_layers()
            if layer != external_layer
        ]
        for database in dict.fromkeys(map(self.database, LAYERS)):
            for table_dir in (self._folder(database) / "tables").children():
                if (
                    definition := _get_definition_journal(table_dir).finished(
                        table_dir.name
                    )
                ) and (table_dir / "data").exists():
                    tables.append(self._defined_table(table_dir.name, definition))
        return tables

    def attach(self, as_writer: bool = False) -> "Warehouse":
        """Register the stored tables in the catalog, which may be empty in a new session.

        Interrupted writes are recovered if `as_writer` is set, and raise `UnfinishedChange`
        otherwise.
        """
        self._own_databases()
        for layer in self.stored_layers():
            self.setup(layer)
        for table in self.stored_tables():
            self._create_database(table.name.partition(".")[0])
            table.create()
            if as_writer:
                table.recover()
            table.require_settled()
        return self

    def create_database(self, layer: str) -> str:
        """Create the layer's database if it does not exist, and return its name."""
        return self._create_database(self.database(layer))

    def add_table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: str | None = "dt",
        buckets: BucketSpec | None = None,
    ) -> Table:
        """Return an additional table in a layer's database, creating it if it does not exist.

        The definition is persisted with the table so later sessions and erasure jobs can find it.
        """
        self.create_database(layer)
        definition = {
            "layer": layer,
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "buckets": buckets and asdict(buckets),
        }
        table = self._defined_table(name, definition)
        if not _get_definition_journal(table.home).finished(name):
            _get_definition_journal(table.home).record(name, definition)
        table.create()
        return table

    def reset(self, dry_run: bool = False) -> list[str]:
        """Truncate the five tables, keeping their definitions. Return the action descriptions."""
        self._own_databases()
        actions = {}
        for layer, table in self.tables.items():
            if not table.exists():
                continue
            if layer == "staging" and self.layout.text_staging:
                actions[f"detach {table.name} from the landed files"] = (
                    self._detach_staging
                )
            else:
                actions[f"empty table {table.name}"] = table.truncate
        return _run_actions(actions, dry_run)

    def teardown(self, dry_run: bool = False) -> list[str]:
        """Drop the databases and tables, keeping landing files. Return the action descriptions."""
        actions = {
            f"drop database {name}": partial(
                self.spark.sql, f"DROP DATABASE {name} CASCADE"
            )
            for name in self._own_databases()
        }
        return _run_actions(actions, dry_run)

    def _folder(self, database: str) -> Location:
        return self.root / f"{database}.db"

    def _table(
        self, layer: str, name: str, schema: StructType, **storage_options
    ) -> Table:
        database = self.database(layer)
        table_dir = self._folder(database) / "tables" / name
        return Table(
            f"{database}.{name}",
            schema,
            table_dir,
            format=self.layout.format,
            **storage_options,
        )

    def _defined_table(self, name: str, definition: dict) -> Table:
        schema = StructType.fromJson(definition["schema"])
        buckets = definition["buckets"]
        storage_options = {
            "partition_by": definition["partition_by"],
            "buckets": buckets and BucketSpec(**buckets),
        }
        return self._table(definition["layer"], name, schema, **storage_options)

    def _create_database(self, database: str) -> str:
        if not self._has_database(database):
            quoted_path = ddl.quote_literal(self._folder(database).path)
            self.spark.sql(f"CREATE DATABASE {database} LOCATION {quoted_path}")
        return database

    def _has_database(self, database: str) -> bool:
        if not self.spark.catalog.databaseExists(database):
            return False
        actual_location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if Location(self.spark, actual_location).qualified() != self._folder(database):
            raise ValueError(
                f"database {database} is at {actual_location}, outside this warehouse"
            )
        return True

    def _own_databases(self) -> list[str]:
        """Return this warehouse's existing databases. Raise if any has an unexpected location."""
        return [
            db
            for db in dict.fromkeys(map(self.database, LAYERS))
            if self._has_database(db)
        ]

    def _detach_staging(self) -> None:
        """Point staging at an empty directory, since external landing files must not be deleted."""
        self.staging.data.make_folder()
        self.staging.point_at_data()


def _get_definition_journal(table_dir: Location) -> Journal:
    return Journal(table_dir / "definition")


def _run_actions(actions: dict[str, Callable[[], object]], dry_run: bool) -> list[str]:
    for description, action in actions.items():
        log.info("%s%s", "would " if dry_run else "", description)
        if not dry_run:
            action()
    return list(actions)


def create_scratch_warehouse(
    spark: SparkSession, *layers: str, layout: StorageLayout = PARQUET_LAYOUT
) -> Warehouse:
    """Create a uniquely named warehouse in the shared scratch space with only the given layers."""
    root = Scratch(spark, "warehouse").folder.path
    warehouse = Warehouse(spark, root, f"shop_{uuid4().hex[:12]}", layout)
    at_scope_exit(warehouse.teardown)
    return warehouse.setup(*layers) if layers else warehouse
