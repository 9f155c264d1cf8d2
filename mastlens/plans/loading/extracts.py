"""Load CSV extracts into the typed tables that downstream jobs read.

An extract is a file or a directory of files: ``sites.csv``, ``outlets.csv``, ``minimarts.csv`` and
``subscriber_panel.csv.gz``. All extracts in a load are fully staged and validated before any stored table is
replaced, so an invalid delivery leaves the last valid version in place.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from mastlens.operators.profiling import format_null_report
from mastlens.plans.sites.mart import MASTER_TABLES
from mastlens.runtime import run_concurrently, resolve_output_dir
from mastlens.sources.csv_files import read_csv, read_indexed_csv
from mastlens.sources.publishing import StagedCommit
from mastlens.sources.schemas import SCHEMAS
from mastlens.sources.tables import replace_nan_with_null, read_table

log = logging.getLogger(__name__)


class InvalidKeyError(ValueError):
    """Raised when a primary key column contains null or duplicate values."""


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``InvalidKeyError`` with up to five invalid values unless ``key`` is non-null and unique."""
    invalid_keys = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL").take(5)
    if invalid_keys:
        raise InvalidKeyError(
            f"{key} must be filled and unique; rows per offending value: {dict(invalid_keys)}"
        )


def _stage_extract(extract: DataFrame, commit: StagedCommit, name: str) -> DataFrame:
    # Gzip and multiline CSV aren't splittable, so one task reads each file. Rebalance to parallelise the write.
    replace_nan_with_null(extract).hint("rebalance").write.parquet(
        f"{commit.staging}/{name}.parquet"
    )
    return read_table(extract.sparkSession, commit.staging, name)


def load_masters(
    spark: SparkSession, extract_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the site, outlet and minimart master tables from their CSV extracts, and return the sites table."""
    commit = StagedCommit(spark, resolve_output_dir(spark, output_dir))

    def stage_table(name: str) -> DataFrame:
        return _stage_extract(
            read_csv(spark, f"{extract_dir}/{name}.csv", SCHEMAS[name]), commit, name
        )

    log.info(
        "Loading %s",
        format_null_report(
            dict(
                zip(MASTER_TABLES, run_concurrently(spark, stage_table, MASTER_TABLES))
            )
        ),
    )
    for name in MASTER_TABLES:
        commit.swap_in(f"{name}.parquet")
    return read_table(spark, commit.parent, "sites")


def load_panel(
    spark: SparkSession, extract_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the subscriber panel from its gzip CSV extract, whose unnamed first column becomes ``row_no``."""
    commit = StagedCommit(spark, resolve_output_dir(spark, output_dir))
    name = "subscriber_panel"
    extract = read_indexed_csv(spark, f"{extract_dir}/{name}.csv.gz", SCHEMAS[name])
    validate_primary_key(_stage_extract(extract, commit, name), "row_no")
    commit.swap_in(f"{name}.parquet")
    return read_table(spark, commit.parent, name)
