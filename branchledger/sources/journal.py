"""A durable log of job progress."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from branchledger.sources.files import SharedPath


class Journal:
    """An append-only, single-writer log of small JSON entries, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, str(folder))

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Entry numbers are contiguous, so a binary search avoids listing years of entries.
        """
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def read(self, number: int) -> dict[str, Any]:
        """Read an entry. Entry 0 represents the initial state and is empty."""
        return (
            json.loads((self._folder / _file_name(number)).read_text())
            if number
            else {}
        )

    def write(self, number: int, entry: dict[str, Any]) -> None:
        """Append the next entry. Fails if another writer has already used `number`."""
        self._folder.create_file(_file_name(number), json.dumps(entry))

    def _has(self, number: int) -> bool:
        return (self._folder / _file_name(number)).exists()


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
