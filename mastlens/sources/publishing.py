"""Staged commits that replace existing output without deleting it.

Output is written to a staging directory and renamed into place once complete, so a failed write leaves the
last good output intact. Replaced output is archived under ``_runs`` in the same parent directory, which
Spark's readers ignore. Retention is left to the storage owner.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from mastlens.sources import files


def time_stamp() -> str:
    """Return a unique id that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class StagedCommit:
    """A commit of new entries to the ``parent`` directory: write them to ``staging``, then ``swap_in`` each one."""

    spark: SparkSession
    parent: str
    stamp: str = field(default_factory=time_stamp)

    @property
    def staging(self) -> str:
        """The staging directory for new entries."""
        return f"{self.parent}/_runs/{self.stamp}"

    def swap_in(self, name: str, staged_path: str | None = None) -> None:
        """Move the staged entry ``name``, or ``staged_path`` if given, into place, archiving any existing entry."""
        target = f"{self.parent}/{name}"
        if files.exists(self.spark, target):
            files.move(self.spark, target, f"{self.staging}-replaced/{name}")
        files.move(self.spark, staged_path or f"{self.staging}/{name}", target)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` with a staging directory, then move that directory to ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    commit = StagedCommit(spark, parent or ".")
    write_fn(commit.staging)
    commit.swap_in(name, commit.staging)
