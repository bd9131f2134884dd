import pytest

from eventmart import schemas
from eventmart.plans import build, incremental
from eventmart.session import session_settings
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.landing import LandingFolder, restore_files
from eventmart.sources.records import (
    CsvDialect,
    cast_with_defects,
    is_record_line,
    filter_well_formed,
)
from eventmart.sources.tables import Table
from tests.compare import assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    DAY_1,
    DAY_2,
    HEADER,
    Stopped,
    as_line,
    make_event,
    get_file_paths,
    make_df,
    write_landing_files,
    stop,
)

VALID_LINE = as_line(make_event())

# Deliberately malformed records, each mapped to its first defect.
MALFORMED_LINES = {
    "t,view,1": "too_few_fields",
    't,view,1,2,c,"open,3,200001,s': "too_few_fields",
    f"{VALID_LINE},": "too_many_fields",
    "t,view,guest,2,c,b,$3,200001,s": "bad_product_id",
    "t,view,1,4.1E+18,c,b,3,200001,s": "bad_category_id",
    't,view,1,2,c,b,"3,50",200001,s': "bad_price",
    "t,view,1,2,c,b,3,9223372036854775808,s": "bad_user_id",
}


@pytest.fixture
def landing(spark, tmp_path):
    completed_files = {
        "mixed.csv": [VALID_LINE, "", HEADER, *MALFORMED_LINES],
        "good.csv": [VALID_LINE, VALID_LINE],
    }
    return write_landing_files(
        spark, tmp_path, completed_files | {"a.csv.tmp": [VALID_LINE]}
    )


def create_auxiliary_table(new_warehouse, schema):
    return new_warehouse().add_table("ods", "side", schema, partition_by=None)


def test_column_pruning_does_not_change_record_count(landing):
    valid_df = filter_well_formed(cast_with_defects(landing.records()))
    assert (
        valid_df.count()
        == len(valid_df.select("brand").collect())
        == len(valid_df.collect())
        == 3
    )


def test_parses_custom_csv_dialect_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"any header\r\nt;view;1;2;'a;b';'it^'s';3.5;200001;\r\n"
    )
    landing = LandingFolder(spark, str(tmp_path), CsvDialect(";", "'", "^"))
    expected_fields = ("t", "view", "1", "2", "a;b", "it's", "3.5", "200001", None)
    assert landing.text_fields().collect() == [("a.csv", *expected_fields)]
    (record,) = cast_with_defects(landing.records(), landing.dialect).collect()
    assert (record.brand, record.price, record.defect) == ("it's", 3.5, None)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [as_line(make_event(product_id=i)) for i in range(200)]
    landing = write_landing_files(spark, tmp_path, {"a.csv": lines})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        actual = landing.numbered_lines().collect()
    assert_same_rows(
        actual,
        [("a.csv", *numbered_line) for numbered_line in enumerate([HEADER, *lines], 1)],
    )


def test_chunked_restore_preserves_records(spark, landing, tmp_path):
    restored = LandingFolder(spark, str(tmp_path / "restored"))
    restore_files(landing.numbered_lines(), restored, piece_lines=3)
    assert len(list((tmp_path / "restored").rglob("mixed.csv"))) == 4
    assert sorted(restored.files().collect()) == [("good.csv",), ("mixed.csv",)]
    assert_same_rows(restored.text_fields().collect(), landing.text_fields().collect())


@pytest.mark.parametrize("piece_lines", [1, 4, 100])
def test_restore_preserves_line_numbers_across_chunks_and_gaps(
    spark, tmp_path, piece_lines
):
    line_keys = [("a.csv", line_no) for line_no in (2, 3, 5, 7, 8, 21)] + [
        ("b.csv", 6),
        ("old/a.csv", 4),
    ]
    archived_lines = [
        (file_name, line_no, f"line {line_no}") for file_name, line_no in line_keys
    ]
    restored = LandingFolder(spark, str(tmp_path / "restored"))
    restore_files(
        create_local_dataframe(spark, archived_lines, schemas.LINES),
        restored,
        piece_lines,
    )
    assert_same_rows(
        restored.numbered_lines().filter(is_record_line()).collect(), archived_lines
    )
    single_file_df = restored.numbered_lines(["old/a.csv"]).filter(is_record_line())
    assert single_file_df.collect() == archived_lines[-1:]


def test_restore_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark,
        schemas.LINES,
        [{"file_name": "../a.csv", "line_no": 2, "line": VALID_LINE}],
    )
    with pytest.raises(ValueError, match="cannot be the name"):
        restore_files(lines_df, LandingFolder(spark, str(tmp_path / "restored")))


def test_incremental_load_stages_files_exactly_once_after_interruption(
    spark, new_warehouse, tmp_path, monkeypatch
):
    loader = incremental.IncrementalLoader(new_warehouse())
    assert loader.stage(
        write_landing_files(spark, tmp_path, {"a.csv": [VALID_LINE]})
    ) == ["a.csv"]
    landing = write_landing_files(
        spark, tmp_path, {"b.csv": [as_line(make_event(user=BOB)), "junk"]}
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental, "side_by_side", stop)
        loader.stage(landing)

    assert loader.stage(write_landing_files(spark, tmp_path, {"c.csv": []})) == [
        "b.csv",
        "c.csv",
    ]
    assert loader.stage(landing) == []
    assert_same_rows(
        loader.staging.read().select("user_id").collect(), [(ANN,), (BOB,)]
    )
    expected_ledger = [("a.csv", 1, 0, 1), ("b.csv", 1, 1, 2), ("c.csv", 0, 0, 2)]
    assert_same_rows(loader.ledger.read().collect(), expected_ledger)


def test_incremental_load_matches_full_load_after_interruption(
    spark, new_warehouse, tmp_path, monkeypatch
):
    warehouse = new_warehouse()
    full_load_warehouse = new_warehouse()
    loader = incremental.IncrementalLoader(warehouse)
    loader.run(
        write_landing_files(
            spark, tmp_path, {"a.csv": [VALID_LINE, as_line(make_event(day=DAY_2))]}
        )
    )
    unaffected_files = get_file_paths(warehouse.dws, DAY_2)
    landing = write_landing_files(
        spark,
        tmp_path,
        {"b.csv": [VALID_LINE, as_line(make_event("purchase", BOB)), "junk"]},
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental, "summarise", stop)
        loader.run(landing)

    assert loader.run(landing) == [DAY_1]
    assert loader.run(landing) == []
    build.run(full_load_warehouse, landing)
    for layer, table in warehouse.tables.items():
        assert_same_rows(
            table.read().collect(), full_load_warehouse.tables[layer].read().collect()
        )
    assert get_file_paths(warehouse.dws, DAY_2) == unaffected_files
