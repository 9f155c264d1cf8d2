"""Monthly views of the cell-to-site dimension, derived from its snapshots."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_sort,
    col,
    collect_set,
    explode,
    size,
    trunc,
    zeroifnull,
)

from mastlens.functions.periods import month_of, yearmonth
from mastlens.functions.text import cell_key, is_valid_id
from mastlens.operators.joins import skew_join
from mastlens.operators.ranking import mode_per_group
from mastlens.sources.tables import Months, read_table

CELL_MONTH_KEYS = ["yearmonth", "lacci"]
LOCATION_COLUMNS = ["kabupaten", "region_sales", "area_sales"]


def with_cell_month(df: DataFrame) -> DataFrame:
    """Add the join keys ``yearmonth`` (from ``event_date``) and ``lacci`` (from ``lac`` and ``ci``)."""
    return df.withColumns({"yearmonth": yearmonth("event_date"), "lacci": cell_key()})


def filter_valid_cells(cell_sites: DataFrame) -> DataFrame:
    """Keep snapshot rows with non-null ``lac`` and ``ci`` and a valid ``lacci`` and ``site_id``."""
    valid_df = cell_sites.filter(is_valid_id("lacci") & is_valid_id("site_id"))
    return with_cell_month(valid_df.filter("lac IS NOT NULL AND ci IS NOT NULL"))


def build_cell_site_pairs(cell_sites: DataFrame) -> DataFrame:
    """Return the distinct cell-site pairs per month. A cell reassigned within a month maps to all of its sites."""
    return filter_valid_cells(cell_sites).select(*CELL_MONTH_KEYS, "site_id").distinct()


def attribute_to_sites(
    facts: DataFrame, pairs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to sites on cell and month. A fact whose cell maps to several sites counts in full for each."""
    return skew_join(facts, pairs, CELL_MONTH_KEYS, how)


def resolve_site_locations(cell_sites: DataFrame, look_back: int = 0) -> DataFrame:
    """Return the most frequent location among each site's cell rows, per month.

    Rows from the previous ``look_back`` months are also counted. The mode is taken over city, region and area
    together, so the result is always a combination that exists in the data.
    """
    month = trunc("event_date", "month").alias("month")
    location_counts = (
        cell_sites.filter(is_valid_id("site_id"))
        .groupBy(month, "site_id", *LOCATION_COLUMNS)
        .count()
    )
    if look_back:
        target_months = array(
            *[add_months("month", offset) for offset in range(look_back + 1)]
        )
        location_counts = location_counts.withColumn("month", explode(target_months))
        location_counts = location_counts.groupBy(
            "month", "site_id", *LOCATION_COLUMNS
        ).agg(F.sum("count").alias("count"))
    return mode_per_group(
        location_counts, ["month", "site_id"], LOCATION_COLUMNS, "count"
    ).select(
        yearmonth("month").alias("yearmonth"),
        "site_id",
        *LOCATION_COLUMNS,
        col("count").alias("row_count"),
    )


def find_shared_cells(cell_sites: DataFrame, presence: DataFrame) -> DataFrame:
    """Return the cells mapped to multiple sites in a month, with their presence row counts."""
    cells = (
        filter_valid_cells(cell_sites)
        .groupBy(*CELL_MONTH_KEYS)
        .agg(
            array_sort(collect_set("site_id")).alias("site_ids"),
            # For a given cell key, lac determines ci, so counting distinct lac values counts the (lac, ci) pairs.
            size(collect_set("lac")).cast("bigint").alias("code_pairs"),
        )
    )
    presence_counts = with_cell_month(presence).groupBy(*CELL_MONTH_KEYS).count()
    return (
        cells.filter("size(site_ids) > 1")
        .join(presence_counts, CELL_MONTH_KEYS, "left")
        .select(
            *CELL_MONTH_KEYS,
            size("site_ids").cast("bigint").alias("site_count"),
            "site_ids",
            "code_pairs",
            zeroifnull("count").alias("presence_rows"),
        )
    )


def read_pairs_for_days(
    spark: SparkSession, data_dir: str, days: Iterable[date]
) -> DataFrame:
    """Read the cell-site pairs for the months containing ``days``."""
    return cell_site_pairs(
        spark, data_dir, months=sorted({month_of(day) for day in days})
    )


def cell_site_pairs(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Derive each month's cell-to-site lookup from the dimension snapshots."""
    return build_cell_site_pairs(read_table(spark, data_dir, "cell_sites", months))


def site_profile(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the most frequent city, sales region and sales area among each site's cells, per month."""
    return resolve_site_locations(read_table(spark, data_dir, "cell_sites", months))


def cell_key_conflicts(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Find the cells whose sales are attributed to multiple sites, with their presence row counts."""
    return find_shared_cells(
        read_table(spark, data_dir, "cell_sites", months),
        read_table(spark, data_dir, "presence", months),
    )
