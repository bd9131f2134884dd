"""Archive expired detail partitions to a cold table, retaining their summary and funnel rows."""

from datetime import date
from uuid import uuid4

from eventmart import schemas
from eventmart.errors import CheckFailed
from eventmart.operators.differences import differing_rows
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.journal import Journal
from eventmart.sources.tables import Table, as_arranged, balanced_scan_settings


def get_retention_status(day: str | None, cutoff: date) -> str:
    """Return `expired` if `day` is before `cutoff`, else `kept`, or `undated` if not yyyy-MM-dd."""
    try:
        parsed = date.fromisoformat(day or "")
    except ValueError:
        return "undated"
    if parsed.isoformat() != day:
        return "undated"
    return "expired" if parsed < cutoff else "kept"


def _move_partitions(
    detail: Table, archive: Table, days: list[str], move_id: str
) -> None:
    """Copy `days` to `archive`, then drop them from `detail`. Both are idempotent per `move_id`."""
    if detail.journal.finished(move_id):
        return
    with balanced_scan_settings(detail.spark):
        archive.append(detail.read(days), as_arranged, move_id)
        missing_counts = differing_rows(detail.read(days), archive.read(days)).filter(
            "missing_rows > 0"
        )
        if incomplete_days := sorted(row.dt for row in missing_counts.collect()):
            raise CheckFailed(
                f"{archive.name} lacks rows of {', '.join(incomplete_days)}"
            )
    detail.rewrite(detail.read().limit(0), days, move_id)


def archive_expired_partitions(warehouse: Warehouse, cutoff: date) -> Table:
    """Move detail partitions dated before `cutoff` to the cold table and return that table.

    A partition is dropped only after its copy is verified row by row. An interrupted run is resumed
    by the next one. Late-arriving events for an archived day are appended to its cold partition.
    """
    detail = warehouse.dwd
    archive = warehouse.add_table("dwd", "dwd_events_cold", schemas.DWD)
    move_journal = Journal(archive.home / "moves")

    def complete_pending_moves() -> None:
        for move_id, entry in move_journal.pending().items():
            _move_partitions(detail, archive, entry["days"], move_id)
            move_journal.finish(move_id)

    detail.recover()
    complete_pending_moves()
    if days := [
        day
        for day in detail.partitions()
        if get_retention_status(day, cutoff) == "expired"
    ]:
        move_journal.begin(uuid4().hex, {"days": days})
        complete_pending_moves()
    return archive
