"""A job's run log, stored alongside its output."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from mastlens.sources import files
from mastlens.sources.publishing import time_stamp


@dataclass(frozen=True)
class RunLog:
    """An append-only log. Each entry is a separate file, because object stores do not support appends."""

    spark: SparkSession
    folder: str

    def append(self, level: str, message: str) -> None:
        """Append an entry with a UTC timestamp."""
        entry = f"{datetime.now(UTC).isoformat()} {level} {message}\n"
        files.write_text(self.spark, f"{self.folder}/{time_stamp()}.log", entry)

    def entries(self) -> list[str]:
        """Return all entries, oldest first."""
        names = sorted(files.list_folder(self.spark, self.folder))
        return [files.read_text(self.spark, f"{self.folder}/{name}") for name in names]
