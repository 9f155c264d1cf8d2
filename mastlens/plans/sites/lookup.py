"""Lookup of selected sites for comparison, without building feature vectors for every site.

The site ID filter is pushed down through the joins: sites filter cells, cells filter subscriber-days, and
subscriber-days filter purchases. Each table is prefiltered at the scan, so shuffle volume scales with the
selected sites rather than the whole network.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastlens.operators.joins import prefilter_by_keys
from mastlens.plans.network.cells import (
    CELL_MONTH_KEYS,
    build_cell_site_pairs,
    with_cell_month,
)
from mastlens.plans.network.presence import SUBSCRIBER_DAY_KEYS
from mastlens.plans.packages.features import aggregate_offers
from mastlens.plans.packages.peers import DEFAULT_MONTH, aggregate_purchase_features
from mastlens.runtime import checkpoint, create_local_df
from mastlens.sources.tables import read_control_list, read_table

LOCATION_COLUMNS = [
    "regional",
    "kabupaten",
    "archetype",
    "longitude_fix",
    "latitude_fix",
]


def aggregate_offers_for_sites(
    selected_ids: DataFrame,
    purchases: DataFrame,
    presence: DataFrame,
    cell_sites: DataFrame,
) -> DataFrame:
    """Aggregate purchases by month and package for each site whose ``site_id`` is in ``selected_ids``."""
    cell_site_pairs = checkpoint(
        build_cell_site_pairs(prefilter_by_keys(cell_sites, selected_ids))
    )
    site_presence = prefilter_by_keys(
        with_cell_month(presence), cell_site_pairs.select(CELL_MONTH_KEYS)
    )
    site_presence = checkpoint(site_presence.select(*SUBSCRIBER_DAY_KEYS, "lac", "ci"))
    return aggregate_offers(
        prefilter_by_keys(
            purchases, site_presence.selectExpr("msisdn", "event_date AS trx_date")
        ),
        site_presence,
        cell_site_pairs,
    )


def describe_sites(
    selected_ids: DataFrame, sites: DataFrame, offers: DataFrame
) -> DataFrame:
    """Join location and purchase features to each selected site ID; an unknown ID gets one row of nulls."""
    site_master = prefilter_by_keys(sites, selected_ids).select(
        "site_id", lit(True).alias("in_master"), *LOCATION_COLUMNS
    )
    site_locations = selected_ids.join(site_master, "site_id", "left").fillna(
        {"in_master": False}
    )
    return site_locations.join(aggregate_purchase_features(offers), "site_id", "left")


def site_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    site_ids: list[str] | None = None,
    month: str = DEFAULT_MONTH
) -> DataFrame:
    """Look up the location and purchase features of the given sites, defaulting to the pilot sites."""
    if site_ids is None:
        requested_ids = read_control_list(spark, data_dir, "pilot_site", "site_id")
    else:
        requested_ids = create_local_df(
            spark, zip(site_ids), "site_id string"
        ).distinct()
    selected_ids = checkpoint(requested_ids.dropna())
    fact_tables = (
        read_table(spark, data_dir, name, [month])
        for name in ("package_purchases", "presence", "cell_sites")
    )
    return describe_sites(
        selected_ids,
        read_table(spark, data_dir, "sites"),
        aggregate_offers_for_sites(selected_ids, *fact_tables),
    )
