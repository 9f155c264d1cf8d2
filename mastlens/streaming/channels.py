"""Maintain the current channel table from versions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from mastlens.operators.joins import null_safe_join
from mastlens.plans.recharges.channels import get_latest_versions
from mastlens.sources.schemas import SCHEMAS
from mastlens.streaming.feeds import FILES_PER_BATCH, StreamStore, read_input_stream

KEYS = ("channel_id",)


def follow_channels(
    spark: SparkSession,
    *,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each channel; an older version never overwrites a newer one.

    Each micro-batch is compared with the stored versions, so the stream needs no state besides the table.
    """
    store = StreamStore(spark, f"{output_dir}/current_channels")
    table = store.table(SCHEMAS["channel_ref"], KEYS)

    def upsert_latest_versions(new_versions: DataFrame, label: str) -> None:
        stored_versions = null_safe_join(
            table.read(), new_versions.select(*KEYS).distinct(), KEYS
        )
        table.upsert(
            get_latest_versions(stored_versions.unionByName(new_versions)), label
        )

    store.catch_up(
        read_input_stream(spark, inbox_dir, "channel_ref", files_per_batch),
        upsert_latest_versions,
    )
    return table.read()
