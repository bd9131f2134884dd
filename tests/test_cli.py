from datetime import datetime
from pathlib import Path

import pytest

from eventmart import schemas
from eventmart.catalog import QUERIES
from eventmart.cli import main
from eventmart.sources.scratch import get_scratch_root
from tests.rows import (
    ANN,
    BOB,
    DAY_1,
    as_line,
    detail,
    make_event,
    get_file_paths,
    make_df,
    write_landing_files,
)


@pytest.fixture
def shop(spark, new_warehouse, tmp_path):
    """Provide a loaded warehouse and a CLI runner for it that returns the exit code."""
    warehouse = new_warehouse()

    def run_cli(command: str, *args) -> int:
        return main(
            [command, warehouse.root.path, *map(str, args), "--name", warehouse.name]
        )

    events = [make_event("view"), make_event("view", BOB), make_event("purchase", BOB)]
    assert (
        run_cli(
            "load",
            write_landing_files(
                spark, tmp_path, {"a.csv": list(map(as_line, events))}
            ).path,
        )
        == 0
    )
    return warehouse, run_cli


def test_reports_are_printed_or_written(spark, shop, tmp_path, capsys):
    warehouse, run_cli = shop
    assert run_cli("report", "daily_pv_uv", "--days", DAY_1) == 0
    assert f"|{DAY_1}|2  |2  |1.0 " in capsys.readouterr().out
    assert (
        run_cli("sql", f"SELECT sum(purchase_amt) AS spent FROM {warehouse.dws.name}")
        == 0
    )
    assert "|10.0 |" in capsys.readouterr().out
    assert run_cli("rank", DAY_1, "--output", tmp_path / "ranks") == 0
    ranks_df = spark.read.parquet(str(tmp_path / "ranks")).select(
        "user_id", "spending_rank"
    )
    assert dict(ranks_df.collect()) == {BOB: 1, ANN: 2}


def test_failed_checks_return_nonzero_exit_code(spark, shop, tmp_path):
    warehouse, run_cli = shop
    for user_count, exit_code in ((2, 0), (3, 1)):
        targets_path = tmp_path / f"targets-{user_count}.csv"
        targets_path.write_text(
            f"check_name,dt,expected\nfunnel_view_users,{DAY_1},{user_count}\n"
        )
        assert run_cli("validate", targets_path) == exit_code
    assert run_cli("reconcile") == 0
    warehouse.dwd.append(detail(spark, make_event()))
    assert run_cli("reconcile") == 1


def test_add_compact_and_erase_commands(spark, shop, tmp_path):
    warehouse, run_cli = shop
    assert (
        run_cli(
            "add",
            write_landing_files(
                spark, tmp_path, {"b.csv": [as_line(make_event("cart"))]}
            ).path,
        )
        == 0
    )
    assert warehouse.ads.read().collect() == [(2, 1, 1, 0.5, 1.0, DAY_1)]
    assert run_cli("compact", "ods") == 0
    assert len(get_file_paths(warehouse.ods)) == 1 and warehouse.ods.read().count() == 4

    erasure_request = {"user_id": BOB, "erase_requested_at": datetime(2024, 3, 4)}
    make_df(spark, schemas.USER_PROFILES, [erasure_request]).write.parquet(
        str(tmp_path / "profiles")
    )
    assert run_cli("erase", tmp_path / "profiles") == 0
    assert warehouse.ads.read().collect() == [(1, 1, 0, 1.0, 0.0, DAY_1)]


def test_detects_layout_and_fails_on_missing_warehouse(spark, tmp_path):
    warehouse_args = [str(tmp_path), "--name", "older_shop"]
    assert main(["reconcile", *warehouse_args]) == 1
    assert main(["setup", *warehouse_args, "--layout", "orc"]) == 0
    assert len(spark.catalog.listTables("older_shop")) == 5
    assert main(["reconcile", *warehouse_args]) == 0


def test_dry_run_lists_actions_without_applying_them(shop, capsys):
    warehouse, run_cli = shop
    run_cli("teardown", "--dry-run")
    run_cli("reset", "--dry-run")
    stdout = capsys.readouterr().out
    assert stdout.count("drop database") == 4 and stdout.count("empty table") == 5
    assert warehouse.dwd.read().count() == 3
    run_cli("teardown")
    assert not warehouse.dwd.exists()


def test_docs_list_every_builtin_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_builtin_query_cleans_up_databases_and_scratch_files(spark, shop_dir, capsys):
    state_before = spark.catalog.listDatabases(), get_scratch_root(spark).children()
    assert main(["query", "build_daily_funnel", shop_dir]) == 0
    assert "view_to_cart_rate" in capsys.readouterr().out
    assert (
        spark.catalog.listDatabases(),
        get_scratch_root(spark).children(),
    ) == state_before


def test_malformed_files_can_be_rejected_quarantined_or_partially_loaded(
    spark, new_warehouse, tmp_path
):
    warehouse = new_warehouse()
    files = {
        "good.csv": [as_line(make_event())],
        "mixed.csv": [as_line(make_event(user=BOB)), "junk"],
    }
    load_args = [
        warehouse.root.path,
        write_landing_files(spark, tmp_path, files).path,
        "--name",
        warehouse.name,
    ]
    assert main(["strict", *load_args]) == 1
    assert main(["strict", *load_args, "--files", "good.csv"]) == 0
    assert main(["quarantine", *load_args, "--output", str(tmp_path / "rejects")]) == 0
    rejected_rows = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert rejected_rows == [("mixed.csv", 3, "too_few_fields", "junk")]
    assert main(["update", *load_args]) == 0
    assert warehouse.ads.read().first().view_users == 2
