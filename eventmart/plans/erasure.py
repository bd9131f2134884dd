"""Delete user data in response to right-to-be-forgotten requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.operators.summaries import daily_funnel
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.scratch import Scratch
from eventmart.sources.tables import Table, balanced_scan_settings

ERASED_ROWS_SCHEMA = schemas.columns(dt=schemas.TEXT, erased_rows=schemas.BIGINT)


def _count_user_rows_by_partition(table: Table, users: DataFrame) -> dict:
    """Count the given users' rows per partition, omitting partitions with no matches."""
    matched_df = table.read().join(users, "user_id", "semi")
    return dict(matched_df.groupBy(table.partition_by or lit(None)).count().collect())


def _recompute_funnel(funnel: Table, summary: DataFrame, days: set[str]) -> None:
    written_days = funnel.overwrite(daily_funnel(summary))
    funnel.drop_partitions(days - set(written_days))


def erase_users(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Delete all rows for users with a non-null `erase_requested_at` and recompute the funnel.

    Covers every stored table with a `user_id` column, regardless of which job created it. Only
    affected partitions are rewritten, and those left empty are dropped, so an interrupted run can
    be completed by rerunning it. The files are then scanned directly, and `CheckFailed` is raised
    with a file path if any still contain an erased user, such as an orphan from an aborted write.

    Returns the `erased_rows` count for each affected day of the detail layer.
    """
    stored_tables = warehouse.attach(as_writer=True).stored_tables()
    tables = [table for table in stored_tables if "user_id" in table.schema.names]
    erased_counts = {}
    with Scratch(warehouse.spark, "erasure") as scratch, balanced_scan_settings(
        warehouse.spark
    ):
        # Materialize the user ids so Spark has size statistics to decide whether to broadcast.
        users = scratch.store(
            profiles.dropna(subset="erase_requested_at").select("user_id")
        )
        for table in tables:
            erased_counts[table.name] = affected_partitions = (
                _count_user_rows_by_partition(table, users)
            )
            if not affected_partitions:
                continue
            existing_df = table.read(
                affected_partitions if table.partition_by else None
            )
            retained_df = existing_df.join(users, "user_id", "anti")
            if table is warehouse.dws and warehouse.ads.exists():
                # Recompute the funnel first: once the summary is rewritten, a retry can no longer
                # identify the affected days.
                _recompute_funnel(warehouse.ads, retained_df, set(affected_partitions))
            table.rewrite(retained_df, affected_partitions)

        for table in tables:
            all_copies_df = table.read_every_copy().select(
                "user_id", "_metadata.file_path"
            )
            residual_df = all_copies_df.join(users, "user_id", "semi")
            residual_cnt, sample_path = residual_df.agg(
                count("*"), F.min("file_path")
            ).first()
            if residual_cnt:
                raise CheckFailed(
                    f"files such as {sample_path} still hold {residual_cnt} rows of erased users"
                )
    return create_local_dataframe(
        warehouse.spark,
        erased_counts.get(warehouse.dwd.name, {}).items(),
        ERASED_ROWS_SCHEMA,
    )
