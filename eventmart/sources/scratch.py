"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They outlive the loss of any executor, and
Spark knows their real size when it decides whether one of them is small enough to broadcast.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set

from eventmart.session import LOCAL_SCRATCH_ENV_VAR
from eventmart.sources.files import Location

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch root. Only local sessions fall back to `LOCAL_SCRATCH_ENV_VAR`."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Location(spark, root)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created inside the block.

    A job's result may read from one of these folders, so it must be consumed within the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def at_scope_exit(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `scratch_scope`, if any, exits."""
    if cleanup := _scope.get():
        cleanup.callback(callback)


class Scratch:
    """A uniquely named temporary folder. As a context manager, it is removed on exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: Location | None = None
    ):
        self.spark = spark
        self.folder = (parent or get_scratch_root(spark)) / f"{prefix}-{uuid4().hex}"
        if parent is None:
            at_scope_exit(self.remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete this folder recursively. Its name is unique, so it holds no unrelated data."""
        self.folder.file_system.delete(self.folder.hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads the result."""
        path = (self.folder / uuid4().hex).path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also compute the named aggregates over the stored rows.

        An `Observation` would avoid the scan, but leaves a session that MLlib cannot serialize.
        """
        stored = self.store(rows)
        (metrics,) = stored.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).collect()
        return stored, metrics.asDict()

    def store_with_values(self, rows: DataFrame, column: str) -> tuple[DataFrame, list]:
        """Like `store`, but also return the distinct values of a partition column, e.g. the day."""
        stored, metrics = self.store_measured(rows, values=collect_set(array(column)))
        return stored, [value for (value,) in metrics["values"]]


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of a result that is read several times or returned to the caller."""
    return Scratch(rows.sparkSession, "result").store(rows)
