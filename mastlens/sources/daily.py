"""Fact tables partitioned by day and bucketed by entity id and date.

A partition can be overwritten independently, and a date window reads only its own partitions. Tables with the same
bucket count store a subscriber's day in the same bucket, so Spark joins them without a shuffle.

However, each bucket is read by a single task. A partition in which a hot key skews one bucket is therefore flagged at
load time, and any window that includes it is read in evenly sized splits, like an unbucketed Parquet table.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, pmod, raise_error

from mastlens.functions.periods import DateWindow, on_days
from mastlens.sources import files
from mastlens.sources.catalog import quote_sql_string
from mastlens.sources.publishing import StagedCommit, publish
from mastlens.sources.schemas import DATE_COLUMNS, FACT_ID_COLUMNS, SCHEMAS

log = logging.getLogger(__name__)

# A day is skewed if its largest bucket exceeds both this row count and this multiple of the mean bucket size.
CROWDED_ROWS, CROWDED_SHARES = 4_000_000, 4
_LAYOUT, _CROWDED = "_LAYOUT.json", "_CROWDED"
# Column metadata key that tags the two bucketing columns. It survives filters and renames.
_BUCKET_MARKER = "daily_buckets"


class InterruptedLoadError(RuntimeError):
    """A load was interrupted after archiving a partition but before committing its replacement."""


@dataclass(frozen=True)
class DailyTable:
    """A fact table stored as Parquet in ``<data_dir>/<name>.daily/day=<yyyy-MM-dd>``.

    The files contain every source column, so each partition directory is self-contained. Spark gets bucketing
    metadata only from its catalog, so reading registers the directory as an external table. Only one job may load a
    table at a time.
    """

    spark: SparkSession
    data_dir: str
    name: str
    buckets: int

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str, name: str) -> Self | None:
        """Return the daily table with this name, or None if it does not exist."""
        layout_path = f"{_folder(data_dir, name)}/{_LAYOUT}"
        if name not in FACT_ID_COLUMNS or not files.exists(spark, layout_path):
            return None
        return cls(
            spark,
            data_dir,
            name,
            json.loads(files.read_text(spark, layout_path))["buckets"],
        )

    @classmethod
    def create(cls, data_dir: str, name: str, buckets: int, rows: DataFrame) -> Self:
        """Create the table from its initial rows. It becomes visible to jobs only once fully written."""
        table = cls(rows.sparkSession, data_dir, name, buckets)

        def write_table(staging_dir: str) -> None:
            table._write(rows, staging_dir)
            files.write_text(
                table.spark,
                f"{staging_dir}/{_LAYOUT}",
                json.dumps({"buckets": buckets}),
            )

        publish(table.spark, table.folder, write_table)
        return table

    @cached_property
    def folder(self) -> str:
        """The fully qualified table path; the catalog would resolve a relative one against its warehouse directory."""
        return files.qualify_path(self.spark, _folder(self.data_dir, self.name))

    @property
    def keys(self) -> tuple[str, str]:
        """The bucketing columns. Including the date spreads a hot id across buckets from day to day."""
        return FACT_ID_COLUMNS[self.name], DATE_COLUMNS[self.name]

    def days(self, window: DateWindow = DateWindow()) -> list[date]:
        """Return the sorted partition dates within a window, without reading any data."""
        return [day for day in _list_days(self.spark, self.folder) if window.holds(day)]

    def load(self, rows: DataFrame) -> list[date]:
        """Overwrite the partitions present in ``rows`` and return their dates.

        All data is staged before any partition is replaced, and the load is idempotent.
        """
        commit = StagedCommit(self.spark, self.folder)
        self._write(rows, commit.staging)
        days = _list_days(self.spark, commit.staging)
        for day in days:
            commit.swap_in(f"day={day}")
        return days

    def read(
        self, window: DateWindow = DateWindow(), by_bucket: bool = True
    ) -> DataFrame:
        """Read a date window with the source schema; raise if an interrupted load left a partition missing.

        With ``by_bucket=False`` the scan uses evenly sized splits, so the bucket count does not limit parallelism.
        """
        days = self.days(window)
        if missing_days := sorted(
            self._days_matching("_runs/*-replaced/day=*", window) - set(days)
        ):
            raise InterruptedLoadError(
                f"Load {self.name} again for {', '.join(map(str, missing_days))}."
            )
        if not by_bucket or self._days_matching(f"day=*/{_CROWDED}", window):
            return self._scan(days)
        df = self._scan(
            days, f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS"
        )
        for key in self.keys:
            df = df.withMetadata(key, {_BUCKET_MARKER: self.buckets})
        return df

    def _days_matching(self, pattern: str, window: DateWindow) -> set[date]:
        iso_dates = (
            path.rpartition("day=")[2].split("/")[0]
            for path in files.glob_paths(self.spark, self.folder, pattern)
        )
        return set(filter(window.holds, map(date.fromisoformat, iso_dates)))

    def _scan(self, days: Sequence[date], bucket_clause: str = "") -> DataFrame:
        table_ddl = f"""({SCHEMAS[self.name]}, day date) USING parquet PARTITIONED BY (day)
            {bucket_clause} LOCATION {quote_sql_string(self.folder)}"""
        table_name = (
            f"{self.name}_daily_{hashlib.sha256(table_ddl.encode()).hexdigest()[:12]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        if days:
            partition_specs = " ".join(
                f"PARTITION (day = DATE '{day}')" for day in days
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name).filter(on_days("day", days)).drop("day")

    def _write(self, rows: DataFrame, folder: str) -> None:
        day = coalesce(
            DATE_COLUMNS[self.name],
            raise_error(lit(f"A row of {self.name} has no date.")),
        )
        # Rebalancing by day and bucket limits the number of files per task and splits skewed buckets.
        bucketed_df = rows.withColumns({"day": day, "_bucket": self._bucket()})
        writer = (
            bucketed_df.hint("rebalance", "day", "_bucket")
            .drop("_bucket")
            .write.partitionBy("day")
        )
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        staging_table = f"{self.name}_staged_{uuid.uuid4().hex}"
        writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
            staging_table, "parquet", path=folder
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
        self._mark_crowded_days(folder)

    def _bucket(self) -> Column:
        """Return the bucket id that Spark's writer assigns to a row."""
        return pmod(F.hash(*self.keys), self.buckets)

    def _mark_crowded_days(self, folder: str) -> None:
        if self.buckets <= CROWDED_SHARES:
            return
        written_df = self.spark.read.schema(f"{SCHEMAS[self.name]}, day date").parquet(
            folder
        )
        bucket_sizes = written_df.groupBy("day", self._bucket()).count().groupBy("day")
        skew_threshold = greatest(
            F.sum("count") * CROWDED_SHARES / self.buckets, lit(CROWDED_ROWS)
        )
        for day, _ in (
            bucket_sizes.agg((F.max("count") > skew_threshold).alias("is_crowded"))
            .filter("is_crowded")
            .collect()
        ):
            log.warning(
                "One bucket of %s is crowded on %s, so joins over that day will shuffle",
                self.name,
                day,
            )
            files.write_text(self.spark, f"{folder}/day={day}/{_CROWDED}", "")


def is_bucketed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``rows`` comes from a bucketed daily table scan with ``keys`` as its two bucketing columns."""
    return len(keys) == 2 and all(
        _BUCKET_MARKER in rows.schema[key].metadata for key in keys
    )


def _folder(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.daily"


def _list_days(spark: SparkSession, folder: str) -> list[date]:
    return sorted(
        date.fromisoformat(name.removeprefix("day="))
        for name in files.list_folder(spark, folder)
    )
