"""A persistent journal of changes to a single table."""

from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from eventmart.sources.files import Location

_PREFIX = "change-"


@dataclass(frozen=True)
class Journal:
    """A change log with one small JSON entry per change, stored under `pending/` or `done/`.

    Entries are published and change state by rename, so readers never see a partial write.
    """

    folder: Location

    def finished(self, change_id: str) -> dict | None:
        """Return the entry for a completed change, or None if it has not completed."""
        entry_path = self._note("done", change_id)
        return entry_path.read_json() if entry_path.exists() else None

    def pending(self) -> dict[str, dict]:
        """Return the entries for started but incomplete changes, keyed by change ID."""
        return {
            unquote(entry_path.name.removeprefix(_PREFIX)): entry_path.read_json()
            for entry_path in (self.folder / "pending").children()
        }

    def begin(self, change_id: str, details: dict) -> None:
        """Record a pending change that must be completed, with the `details` needed to do so."""
        self._write(self._note("pending", change_id), details)

    def finish(self, change_id: str) -> None:
        """Mark a pending change as complete."""
        self._note("pending", change_id).move_to(self._note("done", change_id))

    def record(self, change_id: str, details: dict) -> None:
        """Record a completed change that needs no `begin` call because it is idempotent."""
        self._write(self._note("done", change_id), details)

    def start_afresh(self) -> None:
        """Reset the journal for a truncated table, archiving old entries in a sibling directory."""
        if self.folder.exists():
            self.folder.move_to(
                Location(self.folder.spark, f"{self.folder.path}.{uuid4().hex}")
            )

    def _note(self, state: str, change_id: str) -> Location:
        return self.folder / state / (_PREFIX + quote(change_id, safe=""))

    def _write(self, entry_path: Location, details: dict) -> None:
        temp_path = self.folder / f"draft-{uuid4().hex}"
        temp_path.write_json(details)
        temp_path.move_to(entry_path)
