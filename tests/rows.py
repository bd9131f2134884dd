"""Helpers for building small test inputs. All events here are synthetic."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.landing import LandingFolder
from eventmart.sources.tables import Table

HEADER = ",".join(schemas.EVENT_FIELDS)
ANN, BOB, CAT = 200_001, 200_002, 200_003
DAY_1 = "2024-03-01"
DAY_2 = "2024-03-02"
DAY_3 = "2024-03-03"


def make_event(kind="view", user=ANN, day=DAY_1, clock="09:00:00", **overrides) -> dict:
    """Build an event with fields for both the staging and the cleaned (DWD) schemas."""
    return {
        "event_time": f"{day} {clock} UTC",
        "event_ts": (
            datetime.fromisoformat(f"{day} {clock}") if day[:4].isdigit() else None
        ),
        "event_type": kind,
        "product_id": 1,
        "price": 10.0,
        "user_id": user,
        "user_session": "s",
        "dt": day,
    } | overrides


def make_df(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    return create_local_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def staged(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, schemas.STAGING, events)


def detail(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, schemas.DWD, events)


def as_line(row: dict) -> str:
    values = (row.get(name) for name in schemas.EVENT_FIELDS)
    return ",".join("" if value is None else str(value) for value in values)


def write_landing_files(
    spark: SparkSession, base_dir: Path, files: dict[str, list[str]]
) -> LandingFolder:
    """Write each file's lines, preceded by a CSV header, to the landing folder under `base_dir`."""
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (landing_dir / name).write_text(
            "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
        )
    return LandingFolder(spark, str(landing_dir))


def get_file_paths(table: Table, *days: str) -> set[str]:
    return set(
        table.read(days or None).selectExpr("_metadata.file_path").toPandas().file_path
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Simulates a process crash partway through an operation."""


def stop(*args, **kwargs):
    raise Stopped
