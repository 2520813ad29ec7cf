"""A commit log of numbered marker files. A table change takes effect once its marker exists."""

from __future__ import annotations

import json
from typing import Any

from gridlake.storage.files import StoragePath


class CommitLog:
    """The commit log of the table in `folder`. Assumes a single writer at a time."""

    def __init__(self, folder: StoragePath):
        self._folder = folder / "commits"
        self._count = self._folder.entry_count()

    def last(self) -> Any:
        """Return the content of the latest commit, or None if the log is empty."""
        version = self._count
        while (self._folder / f"{version + 1}.json").exists():
            version += 1
        self._count = version
        return (
            json.loads((self._folder / f"{version}.json").read_text())
            if version
            else None
        )

    def add(self, content: Any) -> None:
        """Write the commit that follows the one returned by `last`."""
        self._folder.add_file(f"{self._count + 1}.json", json.dumps(content))
