"""Entry points that run the data quality jobs on the datasets in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.build import Deliveries, build_layers
from eventmart.plans.warehouse import create_scratch_warehouse
from eventmart.quality import profiles, validation
from eventmart.sources.datasets import (
    check_targets,
    landing_lines,
    resent_events,
    staging_events,
)
from eventmart.sources.records import parse_lines


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from the staged events and validate them against the expected metrics."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd", "dws", "ads")
    build_layers(warehouse, staging_events(spark, data_dir))
    return validation.validate(warehouse, check_targets(spark, data_dir)).checks


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged month and its resent days, then flag days with inconsistent layers."""
    warehouse = create_scratch_warehouse(spark, "ods", "dwd", "dws", "ads")
    build_layers(warehouse, staging_events(spark, data_dir))
    Deliveries(warehouse).apply_all(resent_events(spark, data_dir))
    return validation.reconcile_layers(warehouse)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and string length for each staging column."""
    return profiles.profile_columns(staging_events(spark, data_dir))


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per day that are kept or dropped by each validation rule."""
    return profiles.audit_dropped_rows(staging_events(spark, data_dir))


def daily_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 11, 1),
    last_day: date = date(2019, 11, 30),
) -> DataFrame:
    """Detect missing days, outages and volume spikes in the staged month."""
    return profiles.detect_daily_volume_anomalies(
        staging_events(spark, data_dir), first_day, last_day
    )


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that reloading the resent days would add or remove."""
    staged = staging_events(spark, data_dir)
    resent = resent_events(spark, data_dir)
    return profiles.diff_resent_events(staged, resent)


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric field values per landing file that a permissive load would cast to null."""
    return profiles.profile_cast_failures(parse_lines(landing_lines(spark, data_dir)))


def loader_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which typed and text staging produce different ODS row counts."""
    return profiles.compare_loaders(parse_lines(landing_lines(spark, data_dir)))
