"""Output tables partitioned by month, where a rerun overwrites only the partitions it builds."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from mastlens.runtime import create_local_df
from mastlens.sources import files
from mastlens.sources.csv_files import csv_writer, read_csv
from mastlens.sources.publishing import StagedCommit
from mastlens.sources.tables import Months

_MANIFEST = "_MANIFEST.json"


class IncompleteMonthError(RuntimeError):
    """A month was never published, or its files do not match its manifest."""


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by month: ``<output_dir>/<name>/month=<yyyyMM>``.

    ``month_column`` is also stored in the files, so each partition directory is self-contained. Each partition
    has a manifest of its files and is validated against it on read.
    """

    name: str
    schema: str
    month_column: str = "yearmonth"

    def folder(self, output_dir: str, month: str) -> str:
        """Return the partition directory for a month."""
        return f"{output_dir}/{self.name}/month={month}"

    def write(self, df: DataFrame, output_dir: str, months: Months = None) -> list[str]:
        """Overwrite the partitions present in ``df`` in a single pass and return the months replaced.

        Any month in ``months`` with no rows is published as an empty partition, so no stale data remains.
        """
        spark = df.sparkSession
        commit = StagedCommit(spark, f"{output_dir}/{self.name}")
        self._writer(df.withColumn("month", col(self.month_column))).partitionBy(
            "month"
        ).save(commit.staging)

        written_months = _list_months(spark, commit.staging)
        replaced_months = sorted({*written_months, *(months or ())})
        for month in replaced_months:
            staged_dir = f"{commit.staging}/month={month}"
            if month not in written_months:
                self._writer(create_local_df(spark, [], self.schema)).save(staged_dir)
            files.write_text(
                spark,
                f"{staged_dir}/{_MANIFEST}",
                json.dumps(files.list_folder(spark, staged_dir)),
            )
            commit.swap_in(f"month={month}")
        return replaced_months

    def is_complete(self, spark: SparkSession, output_dir: str, month: str) -> bool:
        """Return whether a month was published and its file names and sizes still match the manifest."""
        partition_dir = self.folder(output_dir, month)
        manifest_path = f"{partition_dir}/{_MANIFEST}"
        if not files.exists(spark, manifest_path):
            return False
        return json.loads(files.read_text(spark, manifest_path)) == files.list_folder(
            spark, partition_dir
        )

    def read(
        self, spark: SparkSession, output_dir: str, months: Months = None
    ) -> DataFrame:
        """Read ``months`` (all by default) with the declared schema; raise if any is missing or incomplete."""
        if months is None:
            months = _list_months(spark, f"{output_dir}/{self.name}")
            if not months:
                raise IncompleteMonthError(
                    f"{self.name} has no published month in {output_dir}."
                )
        incomplete_months = [
            month for month in months if not self.is_complete(spark, output_dir, month)
        ]
        if incomplete_months:
            raise IncompleteMonthError(
                f"{self.name} is missing or incomplete for {', '.join(incomplete_months)}."
            )
        paths = [self.folder(output_dir, month) for month in sorted(set(months))]
        return (
            self._load(spark, paths)
            if paths
            else create_local_df(spark, [], self.schema)
        )

    def publish(
        self, df: DataFrame, output_dir: str, months: Months = None
    ) -> DataFrame:
        """Write ``df`` and read back the published partitions."""
        return self.read(
            df.sparkSession, output_dir, self.write(df, output_dir, months)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class MonthlyExport(MonthlyTable):
    """A monthly table stored as CSV, for consumers outside Spark."""

    gzip: bool = True

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return csv_writer(df, self.gzip)

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return read_csv(spark, paths, self.schema)


def _list_months(spark: SparkSession, table_dir: str) -> list[str]:
    return [
        name.removeprefix("month=")
        for name in files.list_folder(spark, table_dir)
        if name.startswith("month=")
    ]
