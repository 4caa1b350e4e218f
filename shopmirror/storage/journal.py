"""An append-only commit log of small JSON records, numbered consecutively from 1."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from shopmirror.errors import ConcurrentWriteError
from shopmirror.storage import files


class CommitLog:
    """Log of completed writes. Each record is written atomically, after the data it references."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest commit ID, or 0 if the log is empty.

        Uses binary search because a stream produces too many records to list on every batch.
        """
        upper = 1
        while self.has(upper):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(candidates, True, key=lambda n: not self.has(n))

    def has(self, commit_id: int) -> bool:
        """Return whether the commit exists."""
        return files.exists(self._spark, self._path(commit_id))

    def read(self, commit_id: int) -> dict:
        """Read and parse a commit record."""
        return json.loads(files.read_text(self._spark, self._path(commit_id)))

    def write(self, commit_id: int, record: dict) -> None:
        """Write a commit record, raising ``ConcurrentWriteError`` if its ID is already in use."""
        if not files.write_text_atomically(
            self._spark, self._path(commit_id), json.dumps(record)
        ):
            raise ConcurrentWriteError(
                f"Another writer has published {self._path(commit_id)}"
            )

    def _path(self, commit_id: int) -> str:
        return f"{self._folder}/{commit_id:08d}.json"
