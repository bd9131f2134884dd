"""Input readers for the built-in queries. Each dataset is stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart import schemas


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing CSV files, one row per line."""
    return _read_dataset(spark, data_dir, "landing_lines", schemas.LINES)


def staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed staging events that have not been validated or cleaned."""
    return _read_dataset(spark, data_dir, "staging_events", schemas.STAGING)


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full-day re-exports from the source system, versioned by delivery number."""
    return _read_dataset(spark, data_dir, "resent_events", schemas.RESENT_EVENTS)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving events that missed their daily export, with arrival timestamps."""
    return _read_dataset(spark, data_dir, "late_events", schemas.LATE_EVENTS)


def detail_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned historical events with the detail layer (DWD) schema."""
    return _read_dataset(spark, data_dir, "detail_archive", schemas.DWD)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user profiles, one row per registered user."""
    return _read_dataset(spark, data_dir, "user_profiles", schemas.USER_PROFILES)


def check_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expected metric values used to validate a warehouse build."""
    return _read_dataset(spark, data_dir, "check_targets", schemas.CHECK_TARGETS)
