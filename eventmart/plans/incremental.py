"""Incrementally load each landing file exactly once and propagate its rows through the layers."""

import logging

from pyspark.sql.functions import col, count, lit

from eventmart import schemas
from eventmart.operators.cleaning import to_detail, to_raw
from eventmart.operators.joins import side_by_side
from eventmart.plans.build import summarise
from eventmart.plans.ingest import STAGING_BY_FILE
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.landing import LandingFolder
from eventmart.sources.records import cast_with_defects, filter_well_formed
from eventmart.sources.tables import as_arranged

log = logging.getLogger(__name__)

LOADED_FILES = schemas.columns(
    file_name=schemas.TEXT,
    loaded_rows=schemas.BIGINT,
    skipped_rows=schemas.BIGINT,
    run_no=schemas.INT,
)


class IncrementalLoader:
    """Loads each file that has landed since the last run into the warehouse exactly once.

    Each run stages its files in its own partition, then commits them to the ledger. If it fails
    before committing, the next run reuses its run number and overwrites the partial output. A
    committed run's staging partition is retained until it has been applied to every layer.
    """

    def __init__(self, warehouse: Warehouse):
        staging_schema = schemas.columns(STAGING_BY_FILE, run_no=schemas.INT)
        self.warehouse = warehouse
        self.staging = warehouse.add_table(
            "ods", "ods_staged_runs", staging_schema, "run_no"
        )
        self.ledger = warehouse.add_table("ods", "loaded_files", LOADED_FILES, "run_no")

    def run(self, landing: LandingFolder) -> list[str]:
        """Load new files into all five tables and return the days that received raw events."""
        if self.warehouse.layout.text_staging:
            raise ValueError("text staging shows a whole folder and cannot be added to")
        self.warehouse.setup()
        self.stage(landing)
        pending_runs = set(self.staging.partitions()) & set(self.ledger.partitions())
        days = (
            day
            for run_no in sorted(map(int, pending_runs))
            for day in self._carry_up(run_no)
        )
        return list(dict.fromkeys(days))

    def stage(self, landing: LandingFolder) -> list[str]:
        """Stage the well-formed records from new files and return the file names."""
        self.staging.recover()
        self.ledger.recover()
        run_no = max(map(int, self.ledger.partitions()), default=0) + 1
        new_files_df = landing.files().join(self.ledger.read(), "file_name", "anti")
        new_files = sorted(name for (name,) in new_files_df.collect())
        log.info(
            "%s: run %d found %d new files", self.staging.name, run_no, len(new_files)
        )
        if not new_files:
            return []

        records = landing.records(new_files).withColumn("run_no", lit(run_no))
        events = filter_well_formed(cast_with_defects(records, landing.dialect))
        self.staging.rewrite(events, [run_no], arrange=as_arranged)
        entries = side_by_side(
            landing.record_counts(new_files),
            self.staging.read([run_no])
            .groupBy("file_name")
            .agg(count("*").alias("loaded_rows")),
            key="file_name",
        )
        entries = entries.withColumn(
            "skipped_rows", col("records") - col("loaded_rows")
        )
        self.ledger.overwrite(entries.withColumn("run_no", lit(run_no)))
        return new_files

    def _carry_up(self, run_no: int) -> list[str]:
        """Apply a staged run to every layer.

        Safe to retry: appends are idempotent per run, and the summaries are rebuilt.
        """
        warehouse = self.warehouse
        change_id = f"run-{run_no}"
        events = self.staging.read([run_no]).select(*schemas.STAGING.names)
        raw_events = to_raw(events, warehouse.validity)
        warehouse.staging.append(events, change_id=change_id)
        days = warehouse.ods.append(raw_events, change_id=change_id)
        summarise(
            warehouse, warehouse.dwd.append(to_detail(raw_events), change_id=change_id)
        )
        self.staging.drop_partitions([run_no])
        return days
