"""Tests for joins, ranking, deduplication, pivoting and running totals, including skew handling."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from mastlens.operators import joins
from mastlens.operators.duplicates import find_duplicate_rows, deduplicate_keep_first
from mastlens.operators.ranking import (
    ascending_nulls_last,
    find_best_settings,
    first_per_group,
)
from mastlens.operators.reshape import to_wide
from mastlens.operators.running import add_row_numbers, add_running_totals
from mastlens.runtime import create_local_df
from tests.support import assert_rows_equal, get_final_plan, collect_rows


def test_skew_join_splits_hot_key_against_aggregated_lookup(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS load"
    )
    joined_df = joins.skew_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(collect_rows(joined_df)) == 90_000
    assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, set_conf, monkeypatch, rows, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(joins.materialize_lookup(spark.range(rows)), "id")
    assert len(collect_rows(joined_df)) == rows
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast


def test_first_per_group_limits_before_shuffle(spark):
    df = create_local_df(
        spark,
        [(None, None), (None, "b"), ("k", "b"), ("k", "B")],
        "key string, value string",
    )
    first_rows_df = first_per_group(df, ["key"], ascending_nulls_last("value"))
    assert_rows_equal(first_rows_df, [(None, "b"), ("k", "B")])
    assert "row_number(), 1, Partial" in get_final_plan(first_rows_df)


def test_find_best_settings_keeps_ties(spark):
    rows = [
        ("a", 1, 0.1),
        ("a", 1, 0.2),
        ("a", 2, 0.15),
        ("a", 3, 0.149),
        ("b", 1, -2.0),
        ("b", 2, -1.0),
    ]
    best_df = find_best_settings(
        create_local_df(spark, rows, "city string, n int, gain double"),
        ["city"],
        "n",
        "gain",
    )
    assert_rows_equal(
        best_df, [("a", 1, 0.15, 2), ("a", 2, 0.15, 1), ("b", 2, -1.0, 1)]
    )


def test_deduplication_uses_null_safe_equality(spark):
    rows = [
        (1, None, None, 1.0),
        (2, 20, None, 1.0),
        (3, 30, 1.0, None),
        (4, 40, 0.0, 1.0),
        (5, 50, -0.0, 1.0),
    ]
    df = create_local_df(spark, rows, "no bigint, id bigint, a double, b double")
    assert_rows_equal(
        deduplicate_keep_first(df, ["a", "b"], "no"), [rows[0], rows[2], rows[3]]
    )
    duplicates_df = find_duplicate_rows(df, ["a", "b"], "no").select(
        "no", "first_no", "group_size"
    )
    assert_rows_equal(duplicates_df, [(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2)])


def test_large_duplicate_group_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(24_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS content")
    duplicates_df = find_duplicate_rows(df, ["content"], "id")
    partition_counts = collect_rows(
        duplicates_df.groupBy("first_id", "group_size", spark_partition_id()).count()
    )
    assert {row[:2] for row in partition_counts} == {(0, 8_000)}
    assert max(row[-1] for row in partition_counts) < 1_300


def test_large_lookup_is_evaluated_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    assert (
        joins.materialize_lookup(
            spark.range(0, 100, 1, 1).mapInArrow(count_rows, "id long")
        ).count()
        == rows_evaluated.value
        == 100
    )


def test_to_wide_handles_case_collisions_and_dots_in_column_names(spark):
    rows = [
        ("s", "a.b", 1),
        ("s", "A.b", 2),
        ("t", "a.b", 3),
        ("t", "a.b", 4),
        ("t", "`", 5),
    ]
    wide_df = to_wide(
        create_local_df(spark, rows, "key string, name string, amount bigint"),
        "key",
        "name",
        "amount",
    )
    assert wide_df.columns == ["key", "A.b", "`", "a.b_"]
    assert_rows_equal(wide_df, [("s", 2, 0, 1), ("t", 0, 5, 7)])


@pytest.mark.parametrize("longest_series", [float("inf"), 1_000])
def test_running_totals(spark, set_conf, longest_series):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        spark.range(1_000)
        .selectExpr("int(id < 900) AS series", "id", "id % 7 AS amount")
        .repartition(5)
    )
    expected = []
    for series, ids in ((1, range(899, -1, -1)), (0, range(999, 899, -1))):
        running_totals = list(accumulate(row_id % 7 for row_id in ids))
        expected += [
            (series, row_id, row_id % 7, running_total, running_totals[-1])
            for row_id, running_total in zip(ids, running_totals)
        ]
    assert_rows_equal(
        add_running_totals(df, [desc("id")], ["amount"], ["series"], longest_series),
        expected,
    )


def test_row_numbers_are_consecutive_across_multiple_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = collect_rows(
        add_row_numbers(spark.range(0, 3_000, 3), ["id"], "n").withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in numbered_rows) == [
        (3 * i, i + 1) for i in range(1_000)
    ]
    assert len({row[2] for row in numbered_rows}) > 2
