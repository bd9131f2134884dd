"""Build the layers from staged events: initial loads, reloads, restarts and the full pipeline.

A load overwrites only the date partitions it has rows for, so it must contain complete days. Each
layer is computed from the persisted upstream layer, and only for the days just written to it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.operators.cleaning import to_detail, to_raw
from eventmart.operators.summaries import daily_funnel, user_behavior
from eventmart.plans.ingest import load_staging
from eventmart.plans.warehouse import Warehouse
from eventmart.quality.validation import count_layer_rows_by_day, validate
from eventmart.reports.spending import get_top_spenders
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.landing import LandingFolder
from eventmart.sources.records import cast_permissively
from eventmart.sources.tables import as_arranged, balanced_scan_settings

log = logging.getLogger(__name__)

DELIVERY_LOG = schemas.columns(
    delivery_no=schemas.INT, layer=schemas.TEXT, dt=schemas.TEXT
)
_BUILT_LAYERS = ("ods", "dwd", "dws", "ads")
DAY_SIZES = schemas.columns(
    dt=schemas.TEXT, **{f"{layer}_rows": LongType() for layer in _BUILT_LAYERS}
)


def build_ods(warehouse: Warehouse, staged: DataFrame) -> list[str]:
    """Write valid staged events to the raw layer. Every layer builder returns the days written."""
    return warehouse.ods.overwrite(to_raw(staged, warehouse.validity))


def build_dwd(warehouse: Warehouse, days: list[str]) -> list[str]:
    """Clean the raw events for `days` and write them to the detail layer."""
    # The raw files are already partitioned by day, so only bucketing requires a shuffle.
    arrange = None if warehouse.dwd.buckets else as_arranged
    return warehouse.dwd.overwrite(to_detail(warehouse.ods.read(days)), arrange)


def build_dws(warehouse: Warehouse, days: list[str]) -> list[str]:
    """Aggregate the detail rows for `days` by user and write them to the summary layer."""
    with balanced_scan_settings(warehouse.spark):
        return warehouse.dws.overwrite(user_behavior(warehouse.dwd.read(days)))


def build_ads(warehouse: Warehouse, days: list[str]) -> list[str]:
    """Build the daily funnel for `days` from the summary layer."""
    return warehouse.ads.overwrite(daily_funnel(warehouse.dws.read(days)))


def summarise(warehouse: Warehouse, days: list[str]) -> None:
    """Rebuild the summary layer and the funnel for `days` from the detail layer."""
    build_ads(warehouse, build_dws(warehouse, days))


def load_detail(warehouse: Warehouse, detail: DataFrame) -> list[str]:
    """Write already cleaned events, rebuild their summaries and return the days written."""
    days = warehouse.dwd.overwrite(detail)
    summarise(warehouse, days)
    return days


def build_layers(
    warehouse: Warehouse,
    staged: DataFrame,
    load_id: str | None = None,
    up_to: str = "ads",
) -> dict[str, list[str]]:
    """Build each layer through `up_to` from staged events and return the days written per layer.

    With a `load_id`, each fully written layer is recorded in its table's journal, and a retry with
    the same id resumes after the last recorded layer. A partially written layer has no journal
    entry, so it is rebuilt and its partial output is overwritten.
    """
    builders = {"ods": build_ods, "dwd": build_dwd, "dws": build_dws, "ads": build_ads}
    days_by_layer, layer_input = {}, staged
    for layer in list(builders)[: list(builders).index(up_to) + 1]:
        journal = warehouse.tables[layer].journal
        entry = journal.finished(load_id) if load_id else None
        if entry:
            log.info("%s: already stored by load %s", layer, load_id)
        else:
            entry = {"partitions": builders[layer](warehouse, layer_input)}
            log.info("%s: stored %d days", layer, len(entry["partitions"]))
            if load_id:
                journal.record(load_id, entry)
        days_by_layer[layer] = layer_input = entry["partitions"]
    return days_by_layer


class Deliveries:
    """Applies numbered full-day exports in order and logs the source delivery of each day."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.log = warehouse.add_table(
            "ods", "delivery_log", DELIVERY_LOG, partition_by=None
        )

    def apply(self, delivery_no: int, events: DataFrame) -> None:
        """In each layer, overwrite the days for which the delivery has valid rows at that layer."""
        days_by_layer = build_layers(
            self.warehouse, events, load_id=f"delivery-{delivery_no}"
        )
        entries = [
            (delivery_no, layer, day)
            for layer, days in days_by_layer.items()
            for day in days
        ]
        self.log.append(
            create_local_dataframe(events.sparkSession, entries, DELIVERY_LOG).hint(
                "rebalance"
            )
        )

    def apply_all(self, events: DataFrame) -> None:
        """Apply every delivery in `events` in ascending `delivery_no` order."""
        for (delivery_no,) in sorted(events.select("delivery_no").distinct().collect()):
            self.apply(delivery_no, events.filter(col("delivery_no") == delivery_no))

    def current(self) -> DataFrame:
        """Return the latest delivery number per day for the raw and detail layers."""
        latest_delivery_cols = (
            F.max(when(col("layer") == layer, col("delivery_no"))).alias(
                f"{layer}_delivery"
            )
            for layer in ("ods", "dwd")
        )
        return self.log.read().groupBy("dt").agg(*latest_delivery_cols)


@dataclass(frozen=True)
class RunReport:
    """Run results: row counts (`DAY_SIZES`) for all stored days and `funnel` for those loaded."""

    day_sizes: list[Row]
    funnel: list[Row]
    top_spender: Row | None

    @property
    def row_counts(self) -> dict[str, int]:
        """Total row count per layer across all days."""
        return {
            layer: sum(day[f"{layer}_rows"] for day in self.day_sizes)
            for layer in _BUILT_LAYERS
        }


def stage(
    warehouse: Warehouse, landing: LandingFolder, file_names: list[str] | None = None
) -> DataFrame:
    """Replace the staging table's contents with the landing files and return typed events.

    Typed staging drops malformed records. Text staging keeps them, with nulls for missing or
    unparseable fields, and leaves filtering to the validity rules.
    """
    if not warehouse.layout.text_staging:
        load_staging(warehouse.staging, landing, file_names)
        return warehouse.staging.read()
    if file_names is not None:
        raise ValueError(
            "text staging shows a whole folder and cannot be given a list of files"
        )
    table = landing.as_table(warehouse.staging.name)
    table.unregister()
    table.register()
    return cast_permissively(table.read())


def run(
    warehouse: Warehouse,
    landing: LandingFolder,
    file_names: list[str] | None = None,
    reset: bool = False,
    expected: DataFrame | None = None,
) -> RunReport:
    """Run the full pipeline from landing files to the daily funnel. Reruns are idempotent.

    If `reset` is set, the tables are truncated first. If `expected` values are given, a mismatch
    raises `CheckFailed` after all checks have run.
    """
    warehouse.setup()
    if reset:
        warehouse.reset()
    days = build_layers(warehouse, stage(warehouse, landing, file_names))["ads"]
    report = RunReport(
        day_sizes=count_layer_rows_by_day(warehouse, *_BUILT_LAYERS).collect(),
        funnel=sorted(warehouse.ads.read(days).collect(), key=lambda row: row.dt or ""),
        top_spender=get_top_spenders(warehouse.dws.read()).first(),
    )
    log.info("rows per layer: %s", report.row_counts)
    for row in report.funnel:
        log.info("funnel: %s", row.asDict())
    log.info("top spender: %s", report.top_spender and report.top_spender.asDict())
    if expected is not None:
        validation = validate(warehouse, expected)
        if not validation.ok:
            raise CheckFailed(str(validation), validation.checks)
    return report
