"""Commit log that tracks which batches a persisted index or ledger has ingested."""

from __future__ import annotations

import uuid
from typing import Any

from zipgrove.sources.files import Location


class CommitLog:
    """A log of sequentially numbered JSON files, each holding a batch id and the resulting state.

    A batch writes its data to new folders and then commits. Nothing references those folders until
    the commit, so a failed run leaves the state unchanged. Concurrency control is optimistic: if
    two writers start from the same state, the second commit fails.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        commit_files = folder.glob("commits/*.json", folders=False)
        self._number = len(commit_files)
        entries = [Location(folder.spark, path).read_json() for path in commit_files]
        self._entries = [entry for entry in entries if entry is not None]

    def __contains__(self, batch_id: str) -> bool:
        return any(entry["batch_id"] == batch_id for entry in self._entries)

    def state(self, initial_state: dict[str, Any]) -> dict[str, Any]:
        return self._entries[-1]["state"] if self._entries else initial_state

    def new_folder(self, prefix: str) -> Location:
        return (self.folder / f"{prefix}-{uuid.uuid4().hex}").make()

    def commit(self, batch_id: str, state: dict[str, Any]) -> None:
        commit_file = self.folder / f"commits/{self._number:010d}.json"
        if commit_file.exists():
            raise RuntimeError(
                f"Another writer has committed to {self.folder}; open it again"
            )
        entry = {"batch_id": batch_id, "state": state}
        commit_file.write_json(entry, overwrite=False)
        self._number += 1
        self._entries.append(entry)
