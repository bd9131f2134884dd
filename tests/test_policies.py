import pytest

from eventmart.cli import main
from eventmart.errors import CheckFailed
from eventmart.plans import policies, queries
from eventmart.plans.policies import stage_files
from eventmart.sources.scratch import Scratch
from tests.compare import assert_same_rows
from tests.rows import (
    ANN,
    BOB,
    HEADER,
    as_line,
    make_event,
    write_landing_files,
    get_physical_plan,
    stop,
)

ANNS = as_line(make_event())
BOBS = as_line(make_event(user=BOB))
# The malformed lines are synthetic test data.
FILES = {
    "good.csv": [ANNS, ANNS],
    "mixed.csv": [BOBS, "", HEADER, " \t", f"{BOBS},"],
    "bare.csv": [],
    "upload.csv.tmp": ["junk"],
}
QUARANTINED_ROWS = [
    ("mixed.csv", 5, "too_few_fields", " \t"),
    ("mixed.csv", 6, "too_many_fields", f"{BOBS},"),
]


@pytest.fixture
def landing(spark, tmp_path):
    return write_landing_files(spark, tmp_path, FILES)


@pytest.fixture
def text_scans(monkeypatch) -> list[str]:
    """Capture the physical plans of materialized DataFrames that scan landing files."""
    plans, original_store = [], Scratch.store

    def capture_plan_and_store(scratch, df):
        if "FileScan text" in (plan := get_physical_plan(df)):
            plans.append(plan)
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", capture_plan_and_store)
    return plans


def get_staged_user_ids(warehouse) -> list[int]:
    return sorted(row.user_id for row in warehouse.staging.read().collect())


def test_missing_file_or_unknown_policy_fails_without_writing(new_warehouse, landing):
    warehouse = new_warehouse()
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        stage_files(warehouse, landing, ["mixed.csv", "gone.csv"])
    with pytest.raises(ValueError, match="ignore"):
        stage_files(warehouse, landing, policy="ignore")
    assert warehouse.stored_tables() == []


def test_load_scans_files_only_for_line_numbering_and_parsing(
    new_warehouse, landing, text_scans
):
    stage_files(new_warehouse(), landing)
    assert [plan.count("from_csv") for plan in text_scans] == [0, 1]


def test_input_is_parsed_once_across_error_policies(spark, awkward_dir, text_scans):
    load_report_df = queries.load_with_error_policy(spark, awkward_dir)
    assert {row.policy for row in load_report_df.collect()} == {
        "continue",
        "skip_file",
        "abort",
    }
    assert [plan.count("from_csv") for plan in text_scans] == [0, 1]


def test_load_keeps_all_null_records_and_skips_headers_and_empty_lines(
    spark, new_warehouse, tmp_path
):
    warehouse = new_warehouse()
    assert (
        stage_files(warehouse, write_landing_files(spark, tmp_path, {})).files.collect()
        == []
    )

    files = {"nulls.csv": [",,,,,,,,", "", ",,,,,,,,"], "blank.csv": ["", HEADER, ""]}
    landing = write_landing_files(spark, tmp_path, files)
    (tmp_path / "landing" / "headless.csv").write_text(ANNS)
    expected = [
        ("blank.csv", True, 0, 0, None),
        ("headless.csv", True, 0, 0, None),
        ("nulls.csv", True, 2, 0, None),
    ]
    assert_same_rows(
        stage_files(warehouse, landing, policy="abort").files.collect(), expected
    )
    assert_same_rows(warehouse.staging.read().collect(), [(None,) * 9] * 2)


def test_load_fails_reconciliation_if_quarantine_drops_a_line(
    new_warehouse, landing, monkeypatch
):
    write_quarantine = policies._set_aside

    def write_incomplete_quarantine(quarantine, malformed_df, files):
        write_quarantine(quarantine, malformed_df.filter("line_no <> 5"), files)

    monkeypatch.setattr(policies, "_set_aside", write_incomplete_quarantine)
    with pytest.raises(CheckFailed, match="1 files do not add up"):
        stage_files(new_warehouse(), landing)


def test_stage_command_fails_on_abort_and_builds_layers_on_skip_file(
    new_warehouse, landing, capsys
):
    warehouse = new_warehouse()
    command = [
        "stage",
        warehouse.root.path,
        landing.path,
        "--name",
        warehouse.name,
        "--build",
    ]
    assert main([*command, "--on-error", "abort"]) == 1
    assert "|mixed.csv|false" in capsys.readouterr().out and not warehouse.ods.exists()
    assert main([*command, "--on-error", "skip_file"]) == 0
    assert get_staged_user_ids(warehouse) == [ANN, ANN]
    assert warehouse.ads.read().first().view_users == 1
