"""Monthly sales aggregates per outlet, rolled up to the sites that the outlets are assigned to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, zeroifnull

from mastlens.functions.logic import first_match, sum_columns
from mastlens.functions.periods import shift_month, yearmonth
from mastlens.operators.joins import skew_join
from mastlens.plans.network.cells import LOCATION_COLUMNS, resolve_site_locations
from mastlens.plans.outlets.resellers import read_reseller_tokens
from mastlens.runtime import resolve_output_dir
from mastlens.sources.monthly import MonthlyExport
from mastlens.sources.tables import Months, list_table_months, read_table

# Maps each of the four sales feeds to its amount column.
AMOUNT_COLUMN_BY_SALE_KIND = {
    "regular": "denom",
    "starter": "price",
    "package": "price",
    "voucher": "denom",
}
# Minimum number of sales in a month for an outlet to count as active.
ACTIVE_SALES_THRESHOLD = 2

IS_VOUCHER = "sale_kind = 'voucher'"
MEASURES = ("trx", "rev")
SITE_TOTAL_COLUMNS = [
    "outlet_num",
    "active_outlet_num",
    "trx_active_traditional_channel",
    "rev_active_traditional_channel",
]
OUTLET_DATASET = MonthlyExport(
    "site_outlet_dataset",
    """periode string, site_id string, archetype string, outlet_num bigint, active_outlet_num bigint,
    trx_active_traditional_channel bigint, rev_active_traditional_channel double,
    kabupaten string, region_sales string, area_sales string""",
    month_column="periode",
)


def add_sale_measures(sales: DataFrame) -> DataFrame:
    """Keep sales from the four feeds that have an ``outlet_id``, adding ``periode``, ``trx`` (1) and ``rev``."""
    kind = col("sale_kind")
    amount = first_match(
        (kind == name, col(column))
        for name, column in AMOUNT_COLUMN_BY_SALE_KIND.items()
    )
    return sales.filter(
        col("outlet_id").isNotNull() & kind.isin(*AMOUNT_COLUMN_BY_SALE_KIND)
    ).withColumns(
        {"periode": yearmonth("event_date"), "trx": lit(1), "rev": zeroifnull(amount)}
    )


def apply_voucher_weights(sales: DataFrame, tokens: DataFrame) -> DataFrame:
    """Weight voucher sales by their token's ``reseller_numbers``, dropping dealer-only and unknown tokens."""
    vouchers = skew_join(sales.filter(IS_VOUCHER), tokens, ["no_rs"])
    return vouchers.withColumns(
        {name: expr(f"{name} * reseller_numbers") for name in MEASURES}
    ).select(sales.columns)


def aggregate_outlet_sales(sales: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate transactions and revenue per outlet and month, by feed and overall, and flag active outlets."""
    group_columns = ["periode", "outlet_id", "sale_kind", "no_rs"]
    sale_measures = add_sale_measures(sales).select(*group_columns, *MEASURES)
    vouchers = apply_voucher_weights(
        sale_measures.groupBy(*group_columns).agg(*sum_columns(*MEASURES)), tokens
    )
    agg_exprs = []
    for measure in MEASURES:
        agg_exprs += [
            f"sum(if(sale_kind = '{kind}', {measure}, 0)) AS {measure}_{kind}"
            for kind in AMOUNT_COLUMN_BY_SALE_KIND
        ]
        agg_exprs.append(f"sum({measure}) AS total_{measure}")
    eligible_sales = sale_measures.filter(f"NOT {IS_VOUCHER}").union(vouchers)
    monthly_totals = eligible_sales.groupBy("periode", "outlet_id").agg(
        *map(expr, agg_exprs)
    )
    return monthly_totals.withColumn(
        "active", col("total_trx") >= ACTIVE_SALES_THRESHOLD
    )


def aggregate_site_outlets(
    sites: DataFrame,
    outlets: DataFrame,
    activity: DataFrame,
    cell_sites: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Return every site's outlet counts, active outlet sales and location for each of ``months``.

    The location is the most frequent one among the site's cell rows in that month and the previous month.
    """
    site_outlets = (
        outlets.select("site_id", "outlet_id")
        .filter("outlet_id IS NOT NULL")
        .distinct()
    )
    outlet_counts = site_outlets.groupBy("site_id").agg(count("*").alias("outlet_num"))
    active_totals = (
        skew_join(site_outlets, activity.filter("active"), ["outlet_id"])
        .groupBy("periode", "site_id")
        .agg(
            count("*").alias("active_outlet_num"),
            F.sum("total_trx").alias("trx_active_traditional_channel"),
            F.sum("total_rev").alias("rev_active_traditional_channel"),
        )
    )
    locations = resolve_site_locations(cell_sites, look_back=1).withColumnRenamed(
        "yearmonth", "periode"
    )
    return (
        sites.select("site_id", "archetype")
        .join(outlet_counts, "site_id", "left")
        .withColumn("periode", explode(lit(list(months)).cast("array<string>")))
        .join(active_totals, ["periode", "site_id"], "left")
        .join(locations, ["periode", "site_id"], "left")
        .select(
            "periode", "site_id", "archetype", *SITE_TOTAL_COLUMNS, *LOCATION_COLUMNS
        )
        .fillna(0, SITE_TOTAL_COLUMNS)
    )


def build_outlet_dataset(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Build the site outlet dataset from the input tables, skipping any ``months`` without sales."""
    sales_months = list_table_months(spark, data_dir, "outlet_sales", months)
    cell_months = sorted(
        {shift_month(month, offset) for month in sales_months for offset in (-1, 0)}
    )
    return aggregate_site_outlets(
        read_table(spark, data_dir, "sites"),
        read_table(spark, data_dir, "outlets"),
        outlet_monthly_activity(spark, data_dir, months=months),
        read_table(spark, data_dir, "cell_sites", cell_months),
        sales_months,
    )


def outlet_monthly_activity(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Aggregate the four sales feeds per outlet and month, excluding dealer voucher sales."""
    sales = read_table(spark, data_dir, "outlet_sales", months)
    return aggregate_outlet_sales(sales, read_reseller_tokens(spark, data_dir))


def site_outlet_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each site's outlet count, active outlet count, active outlet sales and location per month."""
    dataset = build_outlet_dataset(spark, data_dir, months)
    return OUTLET_DATASET.publish(
        dataset, resolve_output_dir(spark, output_dir), months
    )
