"""Stage landing files under an error policy and report the result for each file.

Files are parsed once. Malformed records are always quarantined; the policy only determines which
files have their well-formed records loaded into the staging table.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from eventmart.errors import CheckFailed
from eventmart.operators.joins import join_on
from eventmart.plans.ingest import QUARANTINE, quarantine_table
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.landing import LandingFolder, require_files_exist
from eventmart.sources.records import cast_with_defects, parse_lines, filter_well_formed
from eventmart.sources.scratch import Scratch
from eventmart.sources.tables import Table, as_arranged

log = logging.getLogger(__name__)


class ErrorPolicy(StrEnum):
    """How to handle a malformed record: skip the record, skip its file, or abort the load."""

    CONTINUE = "continue"
    SKIP_FILE = "skip_file"
    ABORT = "abort"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of a load: whether it was `aborted`, and a per-file report either way.

    `files` has `file_name`, `accepted`, `loaded_rows`, `quarantined_rows` and `first_bad_line`.
    """

    files: DataFrame
    aborted: bool

    def raise_if_aborted(self) -> None:
        if self.aborted:
            raise CheckFailed(
                "malformed records aborted the load; see the quarantine", self.files
            )


@dataclass(frozen=True)
class ParsedFiles:
    """Well-formed `events` and `malformed` lines from landing files, before any policy is applied.

    `files` has the total (`records`) and well-formed (`good_rows`) counts for each `file_name`.
    """

    files: DataFrame
    events: DataFrame
    malformed: DataFrame


def _parse_landing_lines(lines: DataFrame, landing: LandingFolder) -> DataFrame:
    """Parse lines into typed fields with their source position and an `is_record` flag.

    Only malformed records keep their raw `line`. Headers and empty lines are retained so that
    files with no records are still reported.
    """
    text_fields = parse_lines(lines, landing.dialect, keep_all=True)
    line = col("line")
    records = cast_with_defects(
        text_fields.withColumn("is_record", line.isNotNull()), landing.dialect
    )
    return records.withColumn("line", when(col("defect").isNotNull(), line))


@contextmanager
def parse_files(
    landing: LandingFolder, file_names: list[str] | None = None
) -> Iterator[ParsedFiles]:
    """Parse the named files, or all completed files, for reuse by loads inside the `with` block."""
    is_record = col("is_record")
    defect = col("defect")
    with Scratch(landing.spark, "parsed") as scratch:
        lines = scratch.store(
            _parse_landing_lines(landing.numbered_lines(file_names), landing)
        )
        files = scratch.store(
            lines.groupBy("file_name").agg(
                count_if(is_record).alias("records"),
                count_if(is_record & defect.isNull()).alias("good_rows"),
            )
        )
        require_files_exist(files, file_names)
        malformed = lines.withColumnRenamed("defect", "reason").dropna(subset="reason")
        malformed = scratch.store(malformed.select(*QUARANTINE.names))
        yield ParsedFiles(files, filter_well_formed(lines.filter(is_record)), malformed)


def _set_aside(quarantine: Table, malformed: DataFrame, files: DataFrame) -> None:
    """Replace the quarantined rows for `files`, keeping other files' rows that await repair."""
    quarantine.recover()
    retained_rows = join_on(quarantine.read(), files, ["file_name"], "anti")
    quarantine.rewrite(retained_rows.unionByName(malformed))


def _count_rows_by_file(files: DataFrame, quarantine: Table) -> DataFrame:
    """Join each file's `records` and `good_rows` with its quarantined count and first bad line."""
    quarantine_stats = (
        quarantine.read()
        .groupBy("file_name")
        .agg(
            count("*").alias("quarantined_rows"),
            F.min("line_no").alias("first_bad_line"),
        )
    )
    return files.join(quarantine_stats, "file_name", "left").fillna(
        0, ["good_rows", "quarantined_rows"]
    )


def _build_file_report(file_stats: DataFrame, is_accepted: Column) -> DataFrame:
    return file_stats.select(
        "file_name",
        is_accepted.alias("accepted"),
        when(is_accepted, col("good_rows")).otherwise(0).alias("loaded_rows"),
        "quarantined_rows",
        "first_bad_line",
    )


def _overwrite_staging(staging: Table, events: DataFrame, report: DataFrame) -> None:
    """Overwrite staging with accepted files' events, only if the row count matches the report."""
    ((expected,),) = report.agg(coalesce(F.sum("loaded_rows"), lit(0))).collect()

    def validate_row_count(written: DataFrame) -> None:
        if (actual := written.count()) != expected:
            raise CheckFailed(
                f"{staging.name} would hold {actual} rows, not {expected}", report
            )

    rejected_files = report.filter("NOT accepted").select("file_name")
    staging.overwrite(
        join_on(events, rejected_files, ["file_name"], "anti"),
        as_arranged,
        validate_row_count,
    )


def _load_with_policy(
    warehouse: Warehouse, parsed: ParsedFiles, policy: ErrorPolicy
) -> LoadOutcome:
    quarantine = quarantine_table(warehouse)
    is_clean = col("quarantined_rows") == 0
    _set_aside(quarantine, parsed.malformed, parsed.files)
    file_stats, metrics = Scratch(warehouse.spark, "account").store_measured(
        _count_rows_by_file(parsed.files, quarantine),
        damaged=count_if(~is_clean),
        unbalanced=count_if(expr("good_rows + quarantined_rows <> records")),
    )
    if metrics["unbalanced"]:
        raise CheckFailed(
            f"the records of {metrics['unbalanced']} files do not add up", file_stats
        )
    aborted = policy is ErrorPolicy.ABORT and metrics["damaged"] > 0
    is_accepted = is_clean if policy is ErrorPolicy.SKIP_FILE else lit(not aborted)
    report = _build_file_report(file_stats, is_accepted)
    if not aborted:
        _overwrite_staging(warehouse.setup("staging").staging, parsed.events, report)
    log.info(
        "%d files hold malformed records; the policy is %s", metrics["damaged"], policy
    )
    return LoadOutcome(report, aborted)


def stage_files(
    warehouse: Warehouse,
    landing: LandingFolder | ParsedFiles,
    file_names: list[str] | None = None,
    policy: ErrorPolicy | str = ErrorPolicy.CONTINUE,
) -> LoadOutcome:
    """Overwrite the staging table with the well-formed records of the accepted files.

    Without `file_names`, all completed files are read. A missing named file raises before any
    table is modified. An aborted load writes to the quarantine but leaves staging unchanged.
    The load is idempotent, even after an interrupted run.

    To reuse parsed files across loads, pass the result of `parse_files` instead of the folder.
    """
    policy = ErrorPolicy(policy)
    if warehouse.layout.text_staging:
        raise ValueError(
            "text staging shows a whole folder and cannot refuse any of it"
        )
    if isinstance(landing, ParsedFiles):
        if file_names is not None:
            raise ValueError(
                "files are chosen when they are parsed; name them in parse_files"
            )
        return _load_with_policy(warehouse, landing, policy)
    with parse_files(landing, file_names) as parsed:
        return _load_with_policy(warehouse, parsed, policy)
