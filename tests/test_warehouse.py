from decimal import Decimal

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.operators.cleaning import Validity
from eventmart.plans import build
from eventmart.plans.warehouse import ORC_LAYOUT, PARQUET_LAYOUT, Warehouse
from eventmart.quality.validation import reconcile_layers
from eventmart.reports.sessions import session_paths
from eventmart.reports.spending import spending_rank
from eventmart.reports.traffic import daily_pv_uv
from eventmart.sources.frames import create_local_dataframe
from tests.compare import assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    CAT,
    DAY_1,
    DAY_2,
    HEADER,
    Stopped,
    as_line,
    make_event,
    get_file_paths,
    write_landing_files,
    staged,
)

# Made up to touch every rule: repeats, bad times and prices, low ids, and misshapen records.
EDGE_CASES = f"""\
2024-03-01 09:00:00 UTC,view,11,2000000000000000001,home.kitchen.kettle,acme,20.5,200001,a
2024-03-01 09:01:00 UTC,cart,11,2000000000000000001,home.kitchen.kettle,acme,20.5,200001,a
2024-03-01 09:02:00 UTC,purchase,11,2000000000000000001,home.kitchen.kettle,acme,20.5,200001,a
2024-03-01 09:02:00 UTC,purchase,11,2000000000000000001,home.kitchen.kettle,acme,20.5,200001,a
2024-03-01 99:00:00 UTC,view,11,2000000000000000001,home.kitchen.kettle,acme,20.5,200001,a
2024-03-01 10:00:00 UTC,purchase,12,2,toys,zed,41.0,200002,b
2024-03-01 10:01:00 UTC,cart,12,2,toys,zed,41.0,200002,b
2024-03-01 10:02:00 UTC,view,12,2,toys,zed,41.0,200002,b
2024-03-01 11:00:00 UTC,cart,13,3,,,,200003,c
2024-03-01 11:01:00 UTC,purchase,13,3,,,0,200003,c
2024-03-01 11:02:00 UTC,purchase,13,3,,,,200003,c
2024-03-01 11:03:00 UTC,purchase,13,3,,,-5,200003,c
2024-03-01 23:59:59 UTC,view,14,4,p.q.r.s,zed,-1,200004,d
2024-03-02 00:00:01 UTC,purchase,15,5,p..r,zed,9.99,200004,d
2024-03-01 12:00:00 UTC,cart,16,6,pets.food,"fur, inc",3.0,100001,
2024-03-01 13:00:00 UTC,wishlist,12,2,toys,zed,41.0,200002,b
2024-03-01 13:01:00 UTC,view,12,2,toys,zed,41.0,100000,e
2024-03-01 13:02:00 UTC,view,12,2,toys,zed,41.0,,e
,view,12,2,toys,zed,41.0,200002,b
2024-03-01 13:03:00 UTC,view,12,2,toys,,,41.0,200002,b
2024-03-01 13:04:00 UTC,view,12
{HEADER}""".splitlines()

TWO_DAY_EVENTS = (
    make_event("view"),
    make_event("purchase"),
    make_event("cart", BOB, DAY_2),
    make_event("view", CAT, DAY_2),
)
parametrize_layouts = pytest.mark.parametrize(
    "layout", [PARQUET_LAYOUT, ORC_LAYOUT], ids=["parquet", "orc"]
)


def create_check_targets_df(spark, **expected):
    rows = [(name, DAY_1, Decimal(str(value))) for name, value in expected.items()]
    return create_local_dataframe(spark, rows, schemas.CHECK_TARGETS)


@parametrize_layouts
def test_the_whole_job_and_its_reports(spark, new_warehouse, tmp_path, layout):
    warehouse = new_warehouse(layout)
    landing = write_landing_files(spark, tmp_path, {"a.csv": EDGE_CASES})
    report = build.run(warehouse, landing)
    assert report.row_counts == {"ods": 15, "dwd": 12, "dws": 6, "ads": 2}
    assert report.funnel == [
        (3, 4, 2, 1.3333, 0.5, DAY_1),
        (0, 0, 1, None, None, DAY_2),
    ]
    assert report.top_spender == (ANN, DAY_1, 41.0)
    assert build.run(warehouse, landing) == report

    assert daily_pv_uv(warehouse.dwd.read()).collect() == [(DAY_1, 4, 3, 1.33)]
    ranks = spending_rank(warehouse.dws.read(), DAY_1).collect()
    assert [row.spending_rank for row in ranks] == [1, 1, 3, 3, 3]
    sessions = session_paths(warehouse.dwd.read()).select(
        "user_session", "session_type"
    )
    assert sessions.collect() == [
        ("a", "full_path"),
        ("b", "full_path"),
        ("d", "browse_only"),
        (None, "cart_abandon"),
        ("c", "cart_abandon"),
    ]


def test_a_run_passes_or_fails_on_its_ten_checks(spark, new_warehouse, tmp_path):
    users = range(ANN, ANN + 6)
    events = [
        *(make_event("view", user, price=None) for user in [*users, *users]),
        *(make_event("cart", user) for user in users[:4]),
        *(
            make_event("purchase", user, price=paid)
            for user, paid in zip(users, (33.2, 1422.0, 273.65))
        ),
    ]
    slipped = as_line(make_event()).replace(",10.0,", ",,10.0,")
    landing = write_landing_files(
        spark, tmp_path, {"a.csv": [*map(as_line, events), slipped]}
    )
    figures = {
        "ods_row_count": 19,
        "dwd_row_count": 19,
        "dws_row_count": 6,
        "funnel_view_users": 6,
        "funnel_cart_users": 4,
        "funnel_purchase_users": 3,
        "funnel_view_to_cart": 0.6667,
        "funnel_cart_to_purchase": 0.75,
        "top_spender_user_id": BOB,
        "top_spender_amt": 1422.0,
    }
    warehouse = new_warehouse()
    build.run(warehouse, landing, expected=create_check_targets_df(spark, **figures))
    with pytest.raises(CheckFailed, match="9 of 10") as failure:
        build.run(
            warehouse,
            landing,
            expected=create_check_targets_df(spark, **figures | {"ods_row_count": 20}),
        )
    assert failure.value.report.filter("NOT passed").first().actual == 19


def test_events_without_a_time_can_be_kept_under_a_null_day(
    spark, new_warehouse, tmp_path
):
    warehouse = new_warehouse(validity=Validity(require_time=False))
    report = build.run(
        warehouse, write_landing_files(spark, tmp_path, {"a.csv": EDGE_CASES})
    )
    assert report.row_counts == {"ods": 16, "dwd": 13, "dws": 7, "ads": 3}


def test_a_reload_replaces_its_own_days_and_touches_no_other(spark, warehouse):
    build.build_layers(warehouse, staged(spark, *TWO_DAY_EVENTS))
    layers = (warehouse.ods, warehouse.dwd, warehouse.dws, warehouse.ads)
    before = [get_file_paths(table, DAY_1) for table in layers]
    build.build_layers(warehouse, staged(spark, make_event("purchase", CAT, DAY_2)))
    assert [get_file_paths(table, DAY_1) for table in layers] == before
    assert warehouse.dws.read([DAY_2]).collect() == [(CAT, 0, 0, 1, 10.0, DAY_2)]


@pytest.mark.parametrize(
    "layer, above", [("dwd", "dws"), ("dws", "ads"), ("ads", None)]
)
def test_a_restart_redoes_the_half_written_layer_only(
    spark, warehouse, monkeypatch, layer, above
):
    builder = getattr(build, f"build_{layer}")
    events = staged(spark, *TWO_DAY_EVENTS)

    def write_one_day_and_stop(warehouse, days):
        builder(warehouse, days[:1])
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(build, builder.__name__, write_one_day_and_stop)
        build.build_layers(warehouse, events, load_id="march")
    raw_files = get_file_paths(warehouse.ods)
    assert {row.stale_layer for row in reconcile_layers(warehouse).collect()} == {
        layer,
        above,
    }

    build.build_layers(warehouse, events, load_id="march")
    assert get_file_paths(warehouse.ods) == raw_files
    funnel = [(1, 0, 1, 0.0, None, DAY_1), (1, 1, 0, 1.0, 0.0, DAY_2)]
    assert_same_rows(warehouse.ads.read().collect(), funnel)


@parametrize_layouts
def test_reset_and_teardown_leave_the_landed_files(
    spark, new_warehouse, tmp_path, layout
):
    warehouse = new_warehouse(layout)
    assert warehouse.reset() == warehouse.teardown() == []
    landing = write_landing_files(spark, tmp_path, {"a.csv": [as_line(make_event())]})
    build.build_layers(
        warehouse.setup(), build.stage(warehouse, landing), load_id="march"
    )

    preview = warehouse.reset(dry_run=True)
    assert warehouse.ads.read().count() == 1
    assert warehouse.reset() == preview
    assert all(table.read().isEmpty() for table in warehouse.tables.values())
    build.build_layers(warehouse, build.stage(warehouse, landing), load_id="march")
    assert warehouse.ads.read().count() == 1

    assert warehouse.teardown(dry_run=True) == warehouse.teardown()
    assert not any(
        table.exists() or table.data.exists() for table in warehouse.tables.values()
    )
    assert landing.files().collect() == [("a.csv",)]


def test_someone_elses_database_of_the_same_name_is_refused(spark, warehouse, tmp_path):
    impostor = Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name)
    for action in (impostor.setup, impostor.attach, impostor.reset, impostor.teardown):
        with pytest.raises(ValueError, match="outside this warehouse"):
            action()
    assert warehouse.dwd.exists()


def test_a_name_must_be_a_plain_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "shop CASCADE")


def test_reconciliation_sees_changed_contents_behind_equal_totals(spark, warehouse):
    days = [f"2024-03-0{no}" for no in range(1, 7)]
    events = (make_event(kind, day=day) for day in days for kind in ("view", "cart"))
    build.build_layers(warehouse, staged(spark, *events))
    changes = (
        ("ods", "user_id", BOB, "dwd"),
        ("ods", "event_type", "cart", "dwd"),
        ("ods", "product_id", 2, "dwd"),
        ("dws", "user_id", BOB, "dws"),
        ("ads", "view_to_cart_rate", 0.5, "ads"),
    )
    for day, (layer, column, value, _) in zip(days, changes):
        table = warehouse.tables[layer]
        table.rewrite(table.read([day]).withColumn(column, lit(value)))
    stale = [row.stale_layer for row in sorted(reconcile_layers(warehouse).collect())]
    assert stale == [*(layer for *_, layer in changes), None]


def test_an_absurd_price_stops_nothing_and_the_session_stays_usable(
    spark, warehouse, tmp_path
):
    lines = [
        as_line(make_event("purchase", price="9" * 19)),
        as_line(make_event("purchase", BOB, price=0.1)),
    ]
    assert (
        build.run(
            warehouse, write_landing_files(spark, tmp_path, {"a.csv": lines})
        ).top_spender.user_id
        == ANN
    )
    ranks = spending_rank(warehouse.dws.read(), DAY_1).select(
        "purchase_amt", "spending_rank"
    )
    assert ranks.collect() == [(1e19, 1), (0.1, 2)]

    examples = spark.range(2).select(
        array_to_vector(array("id")).alias("features"), "id"
    )
    model = LogisticRegression(labelCol="id", maxIter=1).fit(examples)
    assert len(model.transform(examples).collect()) == 2
