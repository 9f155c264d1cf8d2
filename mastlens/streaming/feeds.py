"""Helpers for reading input streams, processing all available data and persisting state across micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mastlens.functions.periods import on_days, yearmonth
from mastlens.operators.joins import (
    BROADCAST_ROWS,
    materialize_lookup,
    prefilter_with_bloom,
)
from mastlens.plans.network.presence import SUBSCRIBER_DAY_KEYS
from mastlens.runtime import create_local_df
from mastlens.sources import files
from mastlens.sources.keyed import UpsertTable
from mastlens.sources.publishing import StagedCommit
from mastlens.sources.schemas import SCHEMAS
from mastlens.sources.tables import replace_nan_with_null

FILES_PER_BATCH = 1_000
# By default Spark ignores files over a week older than the newest one, which would skip delayed deliveries.
_MAX_FILE_AGE = "36500d"


def read_input_stream(
    spark: SparkSession, inbox_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table's incoming files, including subdirectories, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
    )
    return replace_nan_with_null(reader.parquet(f"{inbox_dir}/{table_name}"))


def list_event_dates(rows: DataFrame) -> list[date]:
    """Return a batch's sorted distinct ``event_date`` values, used to prune reads of other tables."""
    return sorted(day for (day,) in rows.select("event_date").distinct().collect())


def on_subscriber_days_of(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to the subscriber-day keys present in ``batch``, without shuffling ``rows``.

    Unmatched rows may remain, so the caller's join or aggregation must tolerate them. A large batch uses a Bloom
    filter, which admits false positives, and filtering is skipped if the batch is at least as large as ``rows``.
    """
    batch_keys = batch.select(SUBSCRIBER_DAY_KEYS)
    if rows.count() <= (batch_size := batch_keys.count()):
        return rows
    if batch_size > BROADCAST_ROWS:
        return prefilter_with_bloom(rows, batch_keys, batch_size)
    return rows.join(
        materialize_lookup(batch_keys.distinct()), SUBSCRIBER_DAY_KEYS, "left_semi"
    )


@dataclass(frozen=True)
class StreamStore:
    """Storage for one streaming job: its result table, its checkpoint and an optional ledger of batch summaries."""

    spark: SparkSession
    path: str

    def table(self, schema: str, keys: tuple[str, ...]) -> UpsertTable:
        """Return the job's result table."""
        return UpsertTable(self.spark, f"{self.path}/table", schema, keys)

    def catch_up(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``process_batch`` on each available micro-batch, with a label that is stable across replays."""
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(batch, f"batch{batch_id}")
        )
        writer = writer.outputMode("update").option(
            "checkpointLocation", f"{self.path}/progress"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def record(self, summary: DataFrame, label: str, days: list[date]) -> DataFrame:
        """Write a batch's summary of ``days`` to the ledger, overwriting any earlier attempt of the same batch.

        The ledger replaces streaming state that would grow with every subscriber and day and could never be
        evicted. It is partitioned by month. Each entry is named after its date range and sorted by ``event_date``,
        so lookups neither list nor read unrelated history. Return the rows as stored.
        """
        commit = StagedCommit(self.spark, f"{self.path}/ledger")
        sorted_df = summary.withColumn(
            "month", yearmonth("event_date")
        ).sortWithinPartitions("month", "event_date")
        sorted_df.write.partitionBy("month").parquet(commit.staging)
        paths = []
        for month_dir in files.list_folder(self.spark, commit.staging):
            days_in_month = [
                day for day in days if _month_partition_dir(day) == month_dir
            ]
            entry = f"{month_dir}/{min(days_in_month)}_{max(days_in_month)}_{label}"
            commit.swap_in(entry, f"{commit.staging}/{month_dir}")
            paths.append(f"{commit.parent}/{entry}")
        return self._read_entries(summary.schema.toDDL(), paths)

    def recall(self, schema: str, label: str, days: list[date]) -> DataFrame:
        """Read the ledger rows that earlier batches wrote for ``days``, excluding the batch with this label."""
        paths = []
        for month_dir in sorted(set(map(_month_partition_dir, days))):
            for entry in files.list_folder(
                self.spark, f"{self.path}/ledger/{month_dir}"
            ):
                first_day, last_day, entry_label = entry.split("_")
                if entry_label != label and any(
                    first_day <= day.isoformat() <= last_day for day in days
                ):
                    paths.append(f"{self.path}/ledger/{month_dir}/{entry}")
        return self._read_entries(schema, paths).filter(on_days("event_date", days))

    def _read_entries(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _month_partition_dir(day: date) -> str:
    return f"month={day:%Y%m}"
