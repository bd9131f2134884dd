from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from eventmart import schemas
from eventmart.errors import UnfinishedChange
from eventmart.plans.warehouse import ORC_LAYOUT, Warehouse
from eventmart.sources import tables
from eventmart.sources.external import ExternalTable, export_by_day
from eventmart.sources.files import Location
from eventmart.sources.journal import Journal
from eventmart.sources.scratch import Scratch, scratch_scope, get_scratch_root
from eventmart.sources.tables import Table
from tests.compare import assert_same_rows
from tests.rows import (
    ANN,
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    detail,
    make_event,
    get_physical_plan,
    stop,
)


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse().setup("dwd")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.dwd
    table.append(
        detail(
            spark, make_event(day=DAY_1), make_event(day=DAY_2), make_event(day="n/a")
        )
    )
    return table


def read_prices_by_date(table):
    return dict(table.read().select("dt", "price").collect())


def test_reading_one_date_prunes_other_partitions(table):
    assert (
        f"= {DAY_1})"
        in get_physical_plan(table.read([DAY_1])).partition("PartitionFilters")[2]
    )


def test_new_catalog_entry_recovers_existing_partitions(table):
    new_table = replace(table, name=f"{table.name}_again")
    new_table.create()
    assert new_table.partitions() == [DAY_1, DAY_2, "n/a"]
    assert_same_rows(new_table.read().collect(), table.read().collect())


def test_append_ignores_uncommitted_output_from_killed_job(spark, table):
    orphaned_task_dir = table.data / "_temporary" / "0" / "task_20240301_0001_m_000000"
    detail(spark, make_event()).write.partitionBy("dt").parquet(orphaned_task_dir.path)
    table.append(detail(spark, make_event()))
    assert table.read([DAY_1]).count() == 2


def double_prices(df):
    return df.withColumn("price", col("price") * 2)


def simulate_interrupted_partition_swap(day):
    """Return a move_to stub for the worst-case failure: old files gone, new ones not yet moved in."""
    original_move_to = Location.move_to
    return lambda src, dst: (
        stop() if src.name == f"dt={day}" else original_move_to(src, dst)
    )


@pytest.mark.parametrize(
    "stopping",
    [
        (Table, "drop_partitions", stop),
        (Location, "move_to", simulate_interrupted_partition_swap(DAY_1)),
        (Location, "move_to", simulate_interrupted_partition_swap(DAY_2)),
        (Journal, "finish", stop),
    ],
)
def test_interrupted_rewrite_rejects_reads_and_is_recovered_exactly_once(
    spark, warehouse, table, monkeypatch, stopping
):
    updated_df = double_prices(table.read([DAY_1, DAY_2]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*stopping)
        table.rewrite(updated_df, [DAY_1, DAY_2, "n/a"])
    with pytest.raises(RuntimeError, match="unfinished change"):
        table.rewrite(updated_df, [DAY_1])
    restarted = Warehouse(spark, warehouse.root.path, warehouse.name)
    for read_fn in (restarted.attach, restarted.dwd.read, restarted.dwd.read_files):
        with pytest.raises(UnfinishedChange, match=table.name):
            read_fn()

    restarted.attach(as_writer=True)
    table.recover()
    assert read_prices_by_date(table) == {DAY_1: 20.0, DAY_2: 20.0}
    assert table.read_every_copy().count() == 2


@pytest.mark.parametrize("stopping", [(tables, "move_all"), (Journal, "finish")])
def test_unpartitioned_table_recovers_from_interrupted_rewrite(
    spark, new_warehouse, monkeypatch, stopping
):
    table = new_warehouse().add_table("dwd", "flat", schemas.DWD, partition_by=None)
    table.append(detail(spark, make_event()))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*stopping, stop)
        table.rewrite(double_prices(table.read()))
    table.append(detail(spark, make_event(day=DAY_2)))
    assert read_prices_by_date(table) == {DAY_1: 20.0, DAY_2: 10.0}


def test_retrying_interrupted_append_is_idempotent(spark, table, monkeypatch):
    events_df = detail(spark, make_event(day=DAY_1), make_event(day=DAY_3))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", simulate_interrupted_partition_swap(DAY_3))
        table.append(events_df, change_id="late")
    for _ in range(2):
        assert table.append(events_df, change_id="late") == [DAY_1, DAY_3]
    assert table.read().count() == 5


def test_rewrite_preserves_bucketing_and_handles_null_partition(spark, new_warehouse):
    table = new_warehouse(ORC_LAYOUT).setup("dwd").dwd
    users = range(ANN, ANN + 20)
    table.append(
        detail(
            spark, *(make_event(user=u, dt=day) for u in users for day in (DAY_1, None))
        )
    )
    table.rewrite(double_prices(table.read([None])), [None])
    spend_df = table.read().groupBy("user_id").sum("price")
    assert "Exchange" not in get_physical_plan(spend_df)
    assert_same_rows(spend_df.collect(), [(user, 30.0) for user in users])
    table.rewrite(table.read().limit(0), [None])
    assert table.partitions() == [DAY_1]


def test_failed_check_aborts_rewrite(table):
    prices_before = read_prices_by_date(table)
    with pytest.raises(Stopped):
        table.rewrite(table.read().limit(0), [DAY_1], check=stop)
    table.recover()
    assert read_prices_by_date(table) == prices_before


def test_external_table_discovers_partitions_and_keeps_files_on_unregister(
    spark, table, tmp_path
):
    export_dir = Location(spark, str(tmp_path / "export"))
    external_table = ExternalTable(
        f"{table.name}_external", schemas.DWD, export_dir, "orc"
    )
    export_by_day(table.read([DAY_1]), export_dir, "orc")
    external_table.register()
    assert external_table.discover() == [DAY_1]
    export_by_day(table.read([DAY_2, "n/a"]), export_dir, "orc")
    assert external_table.discover() == [DAY_2, "n/a"]
    assert external_table.discover() == []
    assert_same_rows(external_table.read().collect(), table.read().collect())

    external_table.unregister()
    assert len(export_dir.children()) == 3
    with pytest.raises(ValueError, match="not an external table"):
        replace(external_table, name=table.name).unregister()


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    outer_scratch = Scratch(spark, "earlier")
    outer_scratch.store(spark.range(1))
    with scratch_scope():
        inner_scratch = Scratch(spark, "inside")
        assert inner_scratch.store(spark.range(3)).count() == 3
    assert inner_scratch.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_scratch.folder.exists()
    assert outer_scratch.folder.exists() and get_scratch_root(spark).exists()
