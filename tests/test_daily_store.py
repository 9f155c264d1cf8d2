"""Tests for the daily store: stored data, partition pruning and overwrites, and shuffle-free bucketed joins."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, input_file_name

from mastlens.functions.periods import DateWindow
from mastlens.plans.loading import fact_store
from mastlens.plans.loading.fact_store import daily_fact_store
from mastlens.plans.packages.features import subscriber_package_months
from mastlens.plans.recharges.composition import (
    build_recharge_composition,
    read_recharge_inputs,
)
from mastlens.sources import daily, files
from mastlens.sources.daily import DailyTable, InterruptedLoadError, is_bucketed
from mastlens.sources.schemas import FACT_ID_COLUMNS
from mastlens.sources.tables import read_source, read_table
from tests.support import (
    assert_rows_equal,
    make_cell_row,
    get_final_plan,
    collect_rows,
    capture_shuffle_read_counts,
    make_presence_row,
    write_tables,
)

DAYS = [date(2021, 10, 31) + timedelta(days) for days in range(3)]
# Synthetic subscribers, skewed so that one hot key has most of the rows.
MSISDNS = [*map(str, range(3_000)), None, "7", *["busy"] * 4_000]
PACKAGE = {"trx": 2, "los_segment": "03. 3-6mo", "package_group": "01. Core"}
FACTS = {
    "presence": [
        make_presence_row(msisdn, day, "1") for day in DAYS for msisdn in MSISDNS
    ],
    "recharges": [
        {"bnum_msisdn": msisdn, "event_date": day, "rech": 5.0}
        for day in DAYS
        for msisdn in MSISDNS
    ],
    "package_purchases": [
        PACKAGE | {"msisdn": msisdn, "trx_date": DAYS[1]} for msisdn in MSISDNS
    ],
    "outlet_sales": [
        {"event_date": DAYS[0], "sale_kind": "regular", "denom": float("nan")}
    ]
    * 2,
}


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"), cell_sites=[make_cell_row("1", "A")], **FACTS
    )


@pytest.fixture(scope="module")
def store_dir(spark, source_dir, tmp_path_factory):
    """Return a data directory whose fact tables exist only in the daily store."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("store") / "it's here",
        cell_sites=[make_cell_row("1", "A")],
    )
    daily_fact_store(spark, source_dir, buckets=4, output_dir=data_dir)
    return data_dir


def files_by_day(table_dir):
    return {
        day.name: {(file.name, file.stat().st_mtime_ns) for file in day.iterdir()}
        for day in table_dir.glob("day=*")
    }


@pytest.mark.parametrize("name", FACT_ID_COLUMNS)
def test_stored_table_matches_source(spark, source_dir, store_dir, name):
    stored_df = DailyTable.find(spark, store_dir, name).read()
    source_df = read_source(spark, source_dir, name)
    assert stored_df.dtypes == source_df.dtypes
    assert sorted(map(repr, collect_rows(stored_df))) == sorted(
        map(repr, collect_rows(source_df))
    )


def test_date_window_prunes_partitions(spark, store_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    df = read_table(spark, store_dir, "presence", ["202111"], last_day=DAYS[1])
    assert re.search(r"PartitionFilters: \[[^\]]*2021-11-01", get_final_plan(df))
    assert {
        file.split("/")[-2] for (file,) in collect_rows(df.select(input_file_name()))
    } == {"day=2021-11-01"}
    assert collect_rows(read_table(spark, store_dir, "presence", ["202201"])) == []


def test_reload_overwrites_only_affected_partitions(spark, tmp_path):
    def load_batch(batch_name, msisdn, **window):
        batch_dir = write_tables(
            tmp_path / batch_name,
            presence=[make_presence_row(msisdn, day, "1") for day in DAYS]
            * len(batch_name),
        )
        return daily_fact_store(
            spark,
            batch_dir,
            output_dir=str(tmp_path),
            buckets=len(batch_name),
            **window,
        )

    assert_rows_equal(
        load_batch("old", None), [("presence", day, 3, 0) for day in DAYS]
    )
    files_before = files_by_day(tmp_path / "presence.daily")
    assert_rows_equal(
        load_batch("newer", "1", first_day=DAYS[1], last_day=DAYS[1]),
        [("presence", DAYS[1], 5, 1)],
    )
    files_after = files_by_day(tmp_path / "presence.daily")
    assert [day for day in files_after if files_after[day] != files_before[day]] == [
        "day=2021-11-01"
    ]

    stored_df = read_table(spark, str(tmp_path), "presence")
    assert_rows_equal(stored_df.groupBy("event_date").count(), zip(DAYS, [3, 5, 3]))
    table = DailyTable.find(spark, str(tmp_path), "presence")
    with pytest.raises(Exception, match="has no date"):
        table.load(
            stored_df.withColumn(
                "event_date", expr("if(msisdn = '1', event_date, NULL)")
            )
        )
    assert (
        table.buckets == 3 and files_by_day(tmp_path / "presence.daily") == files_after
    )


def test_load_interrupted_between_renames_is_detected_on_read(
    spark, source_dir, tmp_path, monkeypatch
):
    df = read_source(spark, source_dir, "presence").filter("msisdn = '1'")
    original_move = files.move
    table = DailyTable.create(str(tmp_path), "presence", 2, df)

    def fail_on_second_day(spark, source, target):
        if target == f"{table.folder}/day={DAYS[1]}":
            raise OSError("stopped")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_on_second_day)
        table.load(df)
    with pytest.raises(InterruptedLoadError, match="presence again for 2021-11-01"):
        table.read()
    assert table.read(DateWindow(DAYS[2])).count() == 1
    table.load(df)
    assert_rows_equal(table.read(), collect_rows(df))


def test_skewed_partition_disables_bucketed_scan_until_reloaded_without_skew(
    spark, source_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily, "CROWDED_ROWS", 1_000)
    source_df = read_source(spark, source_dir, "presence")
    skewed_df = source_df.filter(
        (col("event_date") == DAYS[1]) | (col("msisdn") != "busy")
    )
    table = DailyTable.create(str(tmp_path), "presence", 8, skewed_df)

    assert [
        is_bucketed(table.read(DateWindow(day, day)), table.keys) for day in DAYS
    ] == [True, False, True]
    assert "Bucketed: true" not in get_final_plan(
        table.read().groupBy(*table.keys).count()
    )
    assert_rows_equal(table.read(), collect_rows(skewed_df))
    table.load(source_df.filter("msisdn != 'busy'"))
    assert is_bucketed(table.read(), table.keys)


def test_bucket_count_is_based_on_largest_daily_partition(
    spark, source_dir, monkeypatch
):
    monkeypatch.setattr(fact_store, "ROWS_PER_FILE", 1_000)
    assert (
        fact_store.choose_bucket_count(read_source(spark, source_dir, "presence")) == 8
    )


def test_stored_facts_join_presence_without_shuffle(
    spark, source_dir, store_dir, set_conf
):
    # Only the empty channel list is small enough to be broadcast.
    set_conf("spark.sql.autoBroadcastJoinThreshold", "5000")

    def collect_composition(data_dir):
        return collect_rows(
            build_recharge_composition(
                *read_recharge_inputs(spark, data_dir, ["202111"])
            )
        )

    results = []
    unbucketed_shuffle_rows, bucketed_shuffle_rows = (
        sum(
            capture_shuffle_read_counts(
                spark, lambda: results.append(collect_composition(data_dir)) or results
            )
        )
        for data_dir in (source_dir, store_dir)
    )
    assert_rows_equal(*results)
    assert unbucketed_shuffle_rows > 12_000 and bucketed_shuffle_rows < 200


def test_bucketed_join_plan_has_no_exchange_below_join(
    spark, source_dir, store_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monthly_df = subscriber_package_months(spark, store_dir)
    plan_below_join = get_final_plan(monthly_df).partition("SortMergeJoin")[2]
    assert (
        plan_below_join.count("Bucketed: true") == 4
        and "Exchange hashpartitioning" not in plan_below_join
    )
    assert_rows_equal(
        monthly_df, collect_rows(subscriber_package_months(spark, source_dir))
    )


def test_daily_counts_over_long_window_use_more_tasks_than_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fact_store, "ROWS_PER_COUNT", 500, raising=False)
    presence_rows = [
        make_presence_row(msisdn, day, "1")
        for day in DAYS
        for msisdn in MSISDNS[:3_002]
    ]
    df = read_source(
        spark, write_tables(tmp_path / "source", presence=presence_rows), "presence"
    )
    counts_df = fact_store.compute_daily_counts(
        DailyTable.create(str(tmp_path), "presence", 2, df)
    )
    shuffle_read_counts = capture_shuffle_read_counts(
        spark, lambda: collect_rows(counts_df)
    )
    assert (
        len(shuffle_read_counts) > len(presence_rows) // 500
        and max(shuffle_read_counts) < 600
    )
    assert_rows_equal(counts_df, [("presence", day, 3_002, 3_000) for day in DAYS])
