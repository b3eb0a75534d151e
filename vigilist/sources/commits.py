"""Commit multiple Parquet directories atomically.

Data is always written to new directories and only becomes visible once a numbered JSON commit file
references them. Readers never see partial output from a failed job, and nothing is ever
overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from vigilist.sources.files import Folder


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first, so this job's changes are based on stale state."""


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


class CommitLog:
    """The commit log under a root directory, as of this instance's creation or its last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = Folder(spark, root)
        self._count = self._count_commits()
        self.latest: dict = (
            json.loads(self._root.read_text(_get_commit_path(self._count)))
            if self._count
            else {}
        )

    def _count_commits(self) -> int:
        """Count commits by exponential search. Versions are contiguous from 1, so no directory listing is needed."""
        upper_bound = 1
        while self._root.has(_get_commit_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._root.has(_get_commit_path(version)),
        )

    def new_folder(self) -> str:
        """Return a unique data directory name, relative to the root, for a later commit to reference."""
        return f"data/{self._count + 1:010d}-{uuid.uuid4().hex[:12]}"

    def path(self, folder: str) -> str:
        return f"{self._root.path}/{folder}"

    def commit(self, content: dict) -> None:
        try:
            self._root.publish_text(
                _get_commit_path(self._count + 1), json.dumps(content, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self._root.path} changed while this job was running"
            ) from exc
        self._count += 1
        self.latest = content
