"""A Parquet table with upsert support, for results maintained by incremental loads and streams."""

from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from mastlens.operators.joins import null_safe_join
from mastlens.operators.ranking import first_per_group
from mastlens.runtime import create_local_df
from mastlens.sources import files
from mastlens.sources.publishing import publish


class _Load(NamedTuple):
    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, using null-safe key comparison.

    Each load commits only its changed rows, to a new directory named after its label, and readers take the
    latest row per key. A single rename commits both the data and the record of the load, so an interruption
    always leaves the table consistent. Every ``full_copy_every``-th load compacts the table into a full snapshot
    and starts a new generation of directories, so readers and writers list or open at most one generation,
    regardless of history length. Only one job may write to a table at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    full_copy_every: int = 16

    def labels(self) -> list[str]:
        """Return the labels of the committed loads, oldest first."""
        generations = range(self._last_generation() + 1)
        return [
            load.label
            for generation in generations
            for load in self._loads_of(generation)
        ]

    def has_loaded(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return any(load.label == label for load in self._loads()) or files.exists(
            self.spark, self._marker(label)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(self._loads())).drop("_load")

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Update existing keys and insert new ones. Return False without writing if ``label`` is already committed."""
        if self.has_loaded(label):
            return False
        loads = self._loads()
        load_number = loads[-1].number + 1 if loads else 1
        load = _Load(
            load_number,
            "changes" if load_number % self.full_copy_every else "full",
            label,
        )
        df = df.withColumn("_load", lit(load_number))
        if load.kind == "full":
            df = self._newest(self._versions(loads).unionByName(df))
            for marker_path in (
                self._marker(previous_load.label) for previous_load in loads
            ):
                if not files.exists(self.spark, marker_path):
                    files.write_text(self.spark, marker_path, "")
        publish(self.spark, self._folder(load), df.write.parquet)
        return True

    def merge(
        self,
        increments: DataFrame,
        label: str,
        merge_functions: Mapping[str, Callable[[Column, Column], Column]],
        key_filter: Column | None = None,
    ) -> bool:
        """Upsert ``increments`` after combining each value column with the stored value for the same key.

        ``key_filter`` is a predicate on the keys that every increment must satisfy. It prunes the stored rows read.
        """
        stored_df = (
            self.read() if key_filter is None else self.read().filter(key_filter)
        )
        stored_df = stored_df.withColumnsRenamed(
            {name: f"_stored_{name}" for name in merge_functions}
        )
        joined_df = null_safe_join(increments, stored_df, self.keys, "left")
        merged_columns = [
            fn(col(f"_stored_{name}"), col(name)).alias(name)
            for name, fn in merge_functions.items()
        ]
        return self.upsert(joined_df.select(*self.keys, *merged_columns), label)

    def _marker(self, label: str) -> str:
        """Return the path of the marker file that records a load from an earlier generation."""
        return f"{self.path}/_labels/{label}"

    def _generation(self, generation: int) -> str:
        return f"{self.path}/{generation:06d}"

    def _folder(self, load: _Load) -> str:
        return f"{self._generation(load.number // self.full_copy_every)}/{load.number:08d}-{load.kind}-{load.label}"

    def _last_generation(self) -> int:
        def is_missing(generation: int) -> bool:
            return not files.exists(self.spark, self._generation(generation))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _loads_of(self, generation: int) -> list[_Load]:
        name_parts = (
            name.split("-", 2)
            for name in files.list_folder(self.spark, self._generation(generation))
        )
        return sorted(
            _Load(int(number), kind, label) for number, kind, label in name_parts
        )

    def _loads(self) -> list[_Load]:
        """Return the loads from the last snapshot on. An interrupted compaction leaves the latest generation empty."""
        last_generation = self._last_generation()
        return self._loads_of(last_generation) or self._loads_of(
            max(last_generation - 1, 0)
        )

    def _versions(self, loads: list[_Load]) -> DataFrame:
        schema = f"{self.schema}, _load int"
        if not loads:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, loads))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.keys, [desc("_load")])
