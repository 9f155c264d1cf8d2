"""Tests for predicate pushdown, column pruning, shuffle volume and data skew handling."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from mastlens.plans.lapse.features import lapse_scoring_features
from mastlens.plans.network.presence import aggregate_by_cell
from mastlens.plans.outlets.activity import outlet_monthly_activity
from mastlens.plans.outlets.resellers import read_reseller_tokens
from mastlens.plans.packages.features import (
    subscriber_package_months,
    aggregate_site_products,
)
from mastlens.plans.panel.cleaning import panel_duplicate_groups
from mastlens.plans.panel.profile import panel_sanity_counts
from mastlens.plans.pilot.takeup import (
    pilot_subscriber_sites,
    pilot_takeup_rate,
    pilot_takeup_transactions,
)
from mastlens.plans.recharges.composition import (
    recharge_attribution_audit,
    recharge_composition,
)
from mastlens.plans.sites.coverage import outlet_coverage_pairs
from mastlens.plans.sites.lookup import aggregate_offers_for_sites
from mastlens.plans.sites.mart import build_mart
from mastlens.sources.tables import read_table
from mastlens.streaming.feeds import on_subscriber_days_of
from mastlens.streaming.outlets import aggregate_outlet_activity
from mastlens.streaming.subscribers import count_new_subscribers, map_presence_to_sites
from tests.support import (
    make_cell_row,
    get_final_plan,
    make_control_list_rows,
    collect_rows,
    capture_shuffle_read_counts,
    make_presence_row,
    write_tables,
)

DAY = date(2021, 11, 12)
ROWS = 30_000
SQUARE = "POLYGON ((0.9 0.9, 1.1 0.9, 1.1 1.1, 0.9 1.1, 0.9 0.9))"


def find_scan_line(df, table):
    return next(
        line for line in get_final_plan(df).splitlines() if f"{table}.parquet" in line
    )


def parse_scan_columns(scan_line):
    return re.findall(r"(\w+):", scan_line.partition("ReadSchema: ")[2])


def test_mart_pushes_down_month_filter_and_prunes_columns(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    mart_df = build_mart(spark, sample_dir, "202201")
    for table in ("presence", "recharges", "cell_sites"):
        assert "GreaterThanOrEqual(event_date,2022-01-01)" in find_scan_line(
            mart_df, table
        )
    assert parse_scan_columns(find_scan_line(mart_df, "presence")) == [
        "msisdn",
        "event_date",
        "lac",
        "ci",
    ]
    assert parse_scan_columns(find_scan_line(mart_df, "cell_sites")) == [
        "lac",
        "ci",
        "lacci",
        "site_id",
        "event_date",
    ]


def test_nan_to_null_conversion_preserves_column_pruning(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    assert (
        len(
            parse_scan_columns(
                find_scan_line(
                    panel_sanity_counts(spark, sample_dir), "subscriber_panel"
                )
            )
        )
        == 12
    )


def test_small_pilot_list_filters_presence_before_shuffle(spark, sample_dir):
    plan_above_scan = get_final_plan(
        pilot_subscriber_sites(spark, sample_dir)
    ).partition("presence.parquet")[0]
    assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex("Exchange")


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write synthetic skewed tables in which one hot key holds a third of the rows."""
    keys = ["hot" if i % 3 == 0 else str(i) for i in range(ROWS)]
    purchase_fields = {
        "trx_date": DAY,
        "trx": 1,
        "los_segment": "03. 3-6mo",
        "package_group": "01. Core",
    }
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        presence=[make_presence_row(key, DAY, key) for key in keys],
        recharges=[
            {"bnum_msisdn": key, "event_date": DAY, "rech": 1.0} for key in keys
        ],
        package_purchases=[purchase_fields | {"msisdn": key} for key in keys],
        cell_sites=[make_cell_row(key, key) for key in keys],
        control_lists=make_control_list_rows(pilot_msisdn="hot", pilot_site="hot")
        * (ROWS // 3),
        sites=[
            {
                "site_id": "hot",
                "longitude_fix": 1.0,
                "latitude_fix": 1.0,
                "geometry_wkt": SQUARE,
            }
        ],
        outlets=[
            {
                "outlet_id": key,
                "longitude": 1.0 if key == "hot" else int(key) / 200,
                "lattitude": 1.0,
            }
            for key in keys
        ],
        outlet_sales=[
            {"outlet_id": key, "no_rs": key, "event_date": DAY, "sale_kind": "voucher"}
            for key in keys
        ],
        token_map=[
            {"tokenized_msisdn": key, "msisdn": key, "event_date": DAY} for key in keys
        ],
        subscriber_panel=[{"row_no": i, "city": key} for i, key in enumerate(keys)],
    )


def make_presence_df(spark, num_subscribers):
    """Return a DataFrame with one presence row per subscriber."""
    columns = {
        "event_date": lit(DAY),
        "lac": lit("7"),
        "ci": lit("1"),
        "feed": lit("prepaid"),
    }
    return spark.range(0, num_subscribers, 1, 8).withColumns(
        columns | {"msisdn": expr("string(id)")}
    )


def outlet_stream_batch(spark, data_dir):
    return aggregate_outlet_activity(
        read_table(spark, data_dir, "outlet_sales"),
        read_reseller_tokens(spark, data_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        recharge_composition,
        recharge_attribution_audit,
        subscriber_package_months,
        pilot_takeup_transactions,
        pilot_takeup_rate,
        outlet_monthly_activity,
        outlet_stream_batch,
        outlet_coverage_pairs,
        panel_duplicate_groups,
        lapse_scoring_features,
    ],
)
def test_hot_key_does_not_skew_shuffle_reads(spark, hot_dir, set_conf, job):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    assert (
        max(
            capture_shuffle_read_counts(
                spark, lambda: collect_rows(job(spark, hot_dir))
            )
        )
        < ROWS / 10
    )


def test_skewed_cell_is_split_across_tasks(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    presence_df = make_presence_df(spark, ROWS).withColumn(
        "ci", expr("string(if(id % 3 = 0, 0, id % 500))")
    )
    cell_sites_df = spark.range(500).selectExpr(
        "'202111' AS yearmonth", "concat('7', id) AS lacci", "string(id) AS site_id"
    )
    mapped_df = map_presence_to_sites(presence_df, cell_sites_df)
    assert (
        max(
            capture_shuffle_read_counts(
                spark,
                lambda: collect_rows(
                    count_new_subscribers(mapped_df, mapped_df.limit(0))
                ),
            )
        )
        < ROWS / 10
    )


def test_unskewed_facts_and_presence_are_shuffled_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    presence_df = make_presence_df(spark, ROWS)
    facts_df = make_presence_df(spark, ROWS // 2).withColumn("amount", lit(1))
    shuffle_reads = capture_shuffle_read_counts(
        spark,
        lambda: collect_rows(aggregate_by_cell(facts_df, presence_df, [], ["amount"])),
    )
    assert 1.5 * ROWS <= sum(shuffle_reads) < 1.52 * ROWS


@pytest.mark.parametrize(
    ("facts", "sightings"), [(200_000, 300), (300, 200_000), (5_000, 5_000)]
)
def test_subscriber_day_skewed_on_either_side_is_aggregated_before_join(
    spark, set_conf, facts, sightings
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_msisdn = expr("if(id < 100, string(id), 'busy')")
    facts_df, presence_df = (
        make_presence_df(spark, 100 + num_rows).withColumn("msisdn", skewed_msisdn)
        for num_rows in (facts, sightings)
    )

    def check_totals():
        totals_df = aggregate_by_cell(
            facts_df.withColumn("amount", lit(1)), presence_df, [], ["amount"]
        )
        return collect_rows(totals_df) == [("202111", "71", 100 + facts * sightings)]

    assert sum(capture_shuffle_read_counts(spark, check_totals)) < 300


def test_late_row_does_not_reshuffle_entire_day(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count_shuffled_rows(history_size):
        late_df, history_df = (
            make_presence_df(spark, num_rows).withColumn(
                "site_id", lit(f"site {num_rows}")
            )
            for num_rows in (1, history_size)
        )
        filter_history = partial(on_subscriber_days_of, history_df, late_df)
        return sum(
            capture_shuffle_read_counts(
                spark,
                lambda: collect_rows(count_new_subscribers(late_df, filter_history())),
            )
        )

    assert count_shuffled_rows(ROWS) == count_shuffled_rows(10 * ROWS) < ROWS / 100


def test_large_batch_prefilters_presence_without_shuffling_it(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    batch_df = make_presence_df(spark, 60_000)
    presence_df = make_presence_df(spark, 600_000)

    def check_filtered_counts():
        filtered_df = on_subscriber_days_of(presence_df, batch_df)
        ((true_positives, false_positives),) = collect_rows(
            filtered_df.selectExpr(
                "count_if(id < 60000) AS own", "count_if(id >= 60000) AS others"
            )
        )
        return true_positives == 60_000 and false_positives < 30_000

    assert sum(capture_shuffle_read_counts(spark, check_filtered_counts)) < 61_000


def test_lookup_shuffle_scales_with_requested_sites_not_network_size(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    purchase_exprs = """event_date AS trx_date, '007' AS content_id, '01. Core' AS package_group, 5000L AS harga, 1L AS trx,
        '01. Data' AS package_subgroup, '03. 3-6mo' AS los_segment""".split(
        ","
    )

    def count_shuffled_rows(num_sites, num_requested):
        presence_df = make_presence_df(spark, 100 * num_sites).withColumn(
            "ci", expr("string(id DIV 100)")
        )
        cells_df = presence_df.filter("id % 100 = 0").selectExpr(
            "lac", "ci", "'known' AS lacci", "ci AS site_id", "event_date"
        )
        requested_df = spark.range(num_requested).selectExpr("string(id) AS site_id")

        def check_purchase_counts():
            offers_df = aggregate_offers_for_sites(
                requested_df,
                presence_df.selectExpr("msisdn", *purchase_exprs),
                presence_df,
                cells_df,
            )
            return (
                collect_rows(offers_df.select("site_prod_trx"))
                == [(100,)] * num_requested
            )

        return sum(capture_shuffle_read_counts(spark, check_purchase_counts))

    baseline = count_shuffled_rows(100, 1)
    assert (
        count_shuffled_rows(1_000, 1)
        < 1.1 * baseline
        < 0.2 * count_shuffled_rows(1_000, 10)
    )


def test_purchase_to_site_join_shuffles_once_and_splits_skewed_cell(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    purchases_df = spark.range(0, ROWS, 1, 8).selectExpr(
        "'202111' AS yearmonth",
        "string(if(id % 3 = 0, 0, id)) AS lacci",
        "'007' AS content_id",
        "'Core _ Data' AS category",
        "5000L AS price",
        "id + 1 AS trx",
        "id AS reorder_trx",
    )
    cell_sites_df = spark.range(ROWS).selectExpr(
        "'202111' AS yearmonth", "string(id) AS lacci", "string(id % 10) AS site_id"
    )

    def check_reorder_totals():
        totals = collect_rows(aggregate_site_products(purchases_df, cell_sites_df))
        return len(totals) == 10 and sum(reorders for *_, reorders in totals) == sum(
            range(ROWS)
        )

    shuffle_reads = capture_shuffle_read_counts(spark, check_reorder_totals)
    assert sum(shuffle_reads) < 2.3 * ROWS and max(shuffle_reads) < ROWS / 6
