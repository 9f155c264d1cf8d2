"""Purchases, visited sites and take-up rates of pilot subscribers.

Facts are aggregated per subscriber and day, then filtered to pilot subscribers. If that list is small enough to
broadcast, Spark pushes the semi join below the aggregation; otherwise aggregating first reduces skew from hot MSISDNs.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if, expr, lit

from mastlens.functions.periods import month_end, month_of, month_start
from mastlens.operators.joins import skew_join
from mastlens.plans.network.cells import attribute_to_sites, build_cell_site_pairs
from mastlens.plans.network.presence import (
    SUBSCRIBER_DAY_KEYS,
    count_sightings,
    attribute_to_cells,
    aggregate_by_day,
)
from mastlens.sources.tables import read_control_list, read_table

PACKAGE_COLUMNS = ["content_id", "package_group", "package_subgroup", "category"]
AMOUNT_COLUMNS = ["trx", "rev"]


def attribute_purchases_to_sites(
    daily_purchases: DataFrame, sightings: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Attribute subscribers' daily purchases to cells and sites, dropping those with no match in ``cell_site_pairs``."""
    by_site = attribute_to_sites(
        attribute_to_cells(daily_purchases, sightings, AMOUNT_COLUMNS), cell_site_pairs
    )
    return by_site.select(
        "event_date", "site_id", "lacci", "msisdn", *PACKAGE_COLUMNS, *AMOUNT_COLUMNS
    )


def list_visited_sites(sightings: DataFrame, cell_site_pairs: DataFrame) -> DataFrame:
    """List each subscriber's distinct sites per month, with a null site for unmapped cells."""
    return (
        attribute_to_sites(sightings, cell_site_pairs, "left")
        .select("yearmonth", "msisdn", "site_id")
        .distinct()
    )


def compute_takeup_rate(
    purchase_days: DataFrame, sightings: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Compute, per month and site, the share of its visitors who were seen there on a day they made a purchase."""
    visitors = (
        attribute_to_sites(
            sightings.join(
                purchase_days.withColumn("bought", lit(True)),
                SUBSCRIBER_DAY_KEYS,
                "left",
            ),
            cell_site_pairs,
        )
        .groupBy("yearmonth", "site_id", "msisdn")
        .agg(bool_or("bought").alias("bought"))
    )
    return (
        visitors.groupBy("yearmonth", "site_id")
        .agg(count("*").alias("subscribers_seen"), count_if("bought").alias("buyers"))
        .withColumn("takeup_rate", expr("buyers / subscribers_seen"))
    )


def filter_pilot_subscribers(df: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows whose ``msisdn`` is in the pilot."""
    pilot_subscribers = read_control_list(
        df.sparkSession, data_dir, "pilot_msisdn", "msisdn"
    )
    return skew_join(df, pilot_subscribers, ["msisdn"], "left_semi")


def filter_pilot_sites(df: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows whose ``site_id`` is in the pilot."""
    pilot_sites = read_control_list(df.sparkSession, data_dir, "pilot_site", "site_id")
    return skew_join(df, pilot_sites, ["site_id"], "left_semi")


@dataclass(frozen=True)
class _PilotInputReader:
    """Reads the pilot's input tables for a date range that may be unbounded at either end."""

    spark: SparkSession
    data_dir: str
    first_day: date | None
    last_day: date | None

    def purchases(self) -> DataFrame:
        return self._facts("package_purchases").withColumnsRenamed(
            {"trx_date": "event_date", "revenue": "rev"}
        )

    def pilot_sightings(self) -> DataFrame:
        return filter_pilot_subscribers(
            count_sightings(self._facts("presence")), self.data_dir
        )

    def pairs(self) -> DataFrame:
        """Build cell-site pairs from full months of snapshots, even if the date range covers only part of a month."""
        start_date = self.first_day and month_start(month_of(self.first_day))
        end_date = self.last_day and month_end(month_of(self.last_day))
        return build_cell_site_pairs(
            read_table(
                self.spark,
                self.data_dir,
                "cell_sites",
                first_day=start_date,
                last_day=end_date,
            )
        )

    def pilot_pairs(self) -> DataFrame:
        return filter_pilot_sites(self.pairs(), self.data_dir)

    def _facts(self, table_name: str) -> DataFrame:
        return read_table(
            self.spark,
            self.data_dir,
            table_name,
            first_day=self.first_day,
            last_day=self.last_day,
        )


def pilot_takeup_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Report pilot subscribers' purchases at pilot sites, by day and package."""
    reader = _PilotInputReader(spark, data_dir, first_day, last_day)
    daily_purchases = filter_pilot_subscribers(
        aggregate_by_day(reader.purchases(), PACKAGE_COLUMNS, AMOUNT_COLUMNS), data_dir
    )
    return attribute_purchases_to_sites(
        daily_purchases, reader.pilot_sightings(), reader.pilot_pairs()
    )


def pilot_subscriber_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """List the sites where each pilot subscriber was seen per month, including non-pilot sites."""
    reader = _PilotInputReader(spark, data_dir, first_day, last_day)
    return list_visited_sites(reader.pilot_sightings(), reader.pairs())


def pilot_takeup_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Compute, per month and pilot site, the share of pilot subscribers seen there who bought a package."""
    reader = _PilotInputReader(spark, data_dir, first_day, last_day)
    purchase_days = (
        reader.purchases().filter("trx > 0").select(*SUBSCRIBER_DAY_KEYS).distinct()
    )
    return compute_takeup_rate(
        filter_pilot_subscribers(purchase_days, data_dir),
        reader.pilot_sightings(),
        reader.pilot_pairs(),
    )
