"""SparkSession setup helpers. All jobs also accept an externally created session."""

import atexit
import os
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Environment variable holding the scratch directory for local sessions that do not configure one.
LOCAL_SCRATCH_ENV_VAR = "EVENTMART_LOCAL_SCRATCH"


def configure_local_scratch() -> None:
    """Create a default scratch directory for local sessions if none is set.

    The directory is removed on exit and is never used on a cluster.
    """
    if LOCAL_SCRATCH_ENV_VAR not in os.environ:
        scratch_dir = tempfile.mkdtemp(prefix="eventmart-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        os.environ[LOCAL_SCRATCH_ENV_VAR] = f"file://{scratch_dir}"


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession for development and tests."""
    configure_local_scratch()
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Capturing each expression's call site adds several JVM round trips.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing a few hundred local partition directories is faster than starting a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("eventmart")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for actions inside the block, then restore the previous values.

    Settings are session-wide, so concurrent jobs should use separate sessions.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
