"""A durable progress journal that lets a long computation resume after its Spark application fails."""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import SparkSession

from mastlens.sources import files
from mastlens.sources.publishing import time_stamp


@dataclass(frozen=True)
class Journal:
    """Sequentially numbered JSON records in a directory. Appends are atomic; only one run may write at a time."""

    spark: SparkSession
    folder: str

    def about(self, fingerprint: str) -> Self:
        """Return a separate journal scoped to the computation identified by ``fingerprint``."""
        return replace(
            self,
            folder=f"{self.folder}/{hashlib.sha256(fingerprint.encode()).hexdigest()[:24]}",
        )

    def records(self) -> Iterator[Any]:
        """Yield the records in order. Tuples and arrays are deserialized as lists."""
        for name in sorted(files.list_folder(self.spark, self.folder)):
            yield json.loads(files.read_text(self.spark, f"{self.folder}/{name}"))

    def append(self, record: Any) -> None:
        """Append a record to the journal."""
        temp_path = f"{self.folder}/_{time_stamp()}"
        files.write_text(
            self.spark, temp_path, json.dumps(record, default=np.ndarray.tolist)
        )
        files.move(
            self.spark,
            temp_path,
            f"{self.folder}/{len(files.list_folder(self.spark, self.folder)):06}.json",
        )
