"""Tests for table reads, CSV exports, monthly partition overwrites, upserts and the shared directory."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from mastlens.functions.logic import sum_skipping_nulls
from mastlens.plans.loading.extracts import InvalidKeyError, load_masters, load_panel
from mastlens.runtime import resolve_output_dir, get_shared_dir, create_local_df
from mastlens.sources.catalog import Namespace
from mastlens.sources.csv_files import publish_csv, read_csv, write_csv
from mastlens.sources.keyed import UpsertTable
from mastlens.sources.monthly import IncompleteMonthError, MonthlyExport, MonthlyTable
from mastlens.sources.schemas import SCHEMAS
from mastlens.sources.tables import read_table
from tests.support import (
    EDGE_CASE_STRINGS,
    arrow_schema,
    assert_rows_equal,
    get_final_plan,
    collect_rows,
    write_tables,
)


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sites=[{"site_id": "A", "pop": float("nan"), "site_index": 0.5}]
    )
    assert_rows_equal(
        read_table(spark, data_dir, "sites").select("pop", "site_index"), [(None, 0.5)]
    )


def test_month_filter_prunes_daily_partitions(spark, tmp_path):
    days = [
        date(2021, 10, 31),
        date(2021, 11, 1),
        date(2021, 11, 30),
        date(2021, 12, 1),
    ]
    df = create_local_df(spark, [("t", "1", day) for day in days], SCHEMAS["token_map"])
    df.write.partitionBy("event_date").parquet(str(tmp_path / "token_map.parquet"))
    november_df = read_table(spark, str(tmp_path), "token_map", ["202111"]).select(
        "event_date"
    )
    assert_rows_equal(november_df, [(days[1],), (days[2],)])
    assert "PartitionFilters: [isnotnull(event_date" in get_final_plan(november_df)


@pytest.mark.parametrize("compressed", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, compressed):
    texts = [None, *EDGE_CASE_STRINGS, '""', "a\r\nb", "#comment", " padded ", "\\N"]
    rows = [(text, 0.1 + 0.2, "007") for text in texts] + [
        ("x", None, ""),
        (None, None, None),
        ("y", 1e-310, None),
    ]
    df = create_local_df(spark, rows, "text string, number double, code string")
    assert_rows_equal(publish_csv(df, str(tmp_path / "export"), compressed), rows)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "a int, b int").collect()


@pytest.mark.parametrize("kind", [MonthlyTable, MonthlyExport])
def test_rerun_overwrites_only_requested_months(spark, tmp_path, kind):
    table = kind("totals", "yearmonth string, total bigint")
    output_dir = str(tmp_path)
    table.write(
        create_local_df(
            spark, [("202110", 1), ("202111", 2), ("202112", 3)], table.schema
        ),
        output_dir,
    )
    october_files = sorted(Path(table.folder(output_dir, "202110")).iterdir())

    rerun_df = table.publish(
        create_local_df(spark, [("202111", 20)], table.schema),
        output_dir,
        ["202111", "202112"],
    )
    assert_rows_equal(rerun_df, [("202111", 20)])
    assert_rows_equal(table.read(spark, output_dir), [("202110", 1), ("202111", 20)])
    assert sorted(Path(table.folder(output_dir, "202110")).iterdir()) == october_files


def test_export_is_unchanged_on_failure_and_backed_up_on_overwrite(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(spark.range(2), path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(spark.range(2).selectExpr("1 DIV id AS id"), path)
    assert_rows_equal(read_csv(spark, path, "id bigint"), [(0,), (1,)])

    assert_rows_equal(publish_csv(spark.range(7, 8), path), [(7,)])
    assert_rows_equal(
        read_csv(
            spark, str(next(tmp_path.glob("_runs/*-replaced/export"))), "id bigint"
        ),
        [(0,), (1,)],
    )


def test_monthly_table_is_readable_as_plain_parquet_after_rerun(spark, tmp_path):
    table = MonthlyTable("totals", "yearmonth string, total bigint")
    for total in (1, 2):
        table.write(
            create_local_df(spark, [("202110", total)], table.schema), str(tmp_path)
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "totals")), [("202110", 2, 202110)]
    )


def test_read_raises_on_missing_or_truncated_month(spark, tmp_path):
    table = MonthlyExport("totals", "yearmonth string, total bigint")
    output_dir = str(tmp_path)
    table.write(create_local_df(spark, [("202110", 1)], table.schema), output_dir)
    with pytest.raises(IncompleteMonthError, match="202111"):
        table.read(spark, output_dir, ["202110", "202111"])

    part_file = next(Path(table.folder(output_dir, "202110")).glob("*.csv.gz"))
    assert gzip.decompress(part_file.read_bytes()) == b"yearmonth,total\n202110,1\n"
    part_file.write_bytes(part_file.read_bytes()[:-4])
    with pytest.raises(IncompleteMonthError, match="202110"):
        table.read(spark, output_dir, ["202110"])


def test_upsert_table_merge_is_idempotent_per_label(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, total bigint", ("key",), full_copy_every=3
    )
    batches = {
        "a": [(None, 1), ("", 2), ("x", None)],
        "b": [(None, 10), ("x", None), ("y", None)],
        "c": [("y", 5)],
        "d": [("", 20)],
    }
    applied = [
        table.merge(
            create_local_df(spark, batches[label], table.schema),
            label,
            {"total": sum_skipping_nulls},
        )
        for label in "abbcda"
    ]
    assert applied == [True, True, False, True, True, False]
    assert table.labels() == list("abcd")
    assert_rows_equal(table.read(), [(None, 11), ("", 22), ("x", None), ("y", 5)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, total bigint", ("id",))
    table.upsert(spark.range(2).withColumn("total", col("id")), "first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(
            spark.range(3).selectExpr("id", "10 DIV (id - 2) AS total"), "second"
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 1)])

    assert table.upsert(spark.range(1, 3).selectExpr("id", "7L AS total"), "second")
    assert_rows_equal(table.read(), [(0, 0), (1, 7), (2, 7)])


def test_drop_table_deletes_data_and_is_idempotent(spark, tmp_path):
    namespace = Namespace.create(spark, "upkeep", str(tmp_path))
    for name in ("purchases_202109", "purchases_202110", "other"):
        namespace.create_table(name, spark.range(3))
    namespace.drop_table("purchases_202109")
    namespace.drop_table("purchases_202109")
    assert namespace.table_names("purchases_*") == ["purchases_202110"]
    assert sorted(path.name for path in (tmp_path / "upkeep").iterdir()) == [
        "other",
        "purchases_202110",
    ]


def test_load_masters_round_trips_csv_and_is_idempotent(spark, messy_dir, tmp_path):
    extracts_dir = str(tmp_path / "extracts")
    output_dir = str(tmp_path / "stored")
    source_dfs = {
        name: read_table(spark, messy_dir, name)
        for name in ("sites", "outlets", "minimarts")
    }
    for name, df in source_dfs.items():
        write_csv(df, f"{extracts_dir}/{name}.csv")
    load_masters(spark, extracts_dir, output_dir=output_dir)
    load_masters(spark, extracts_dir, output_dir=output_dir)
    for name, df in source_dfs.items():
        assert_rows_equal(read_table(spark, output_dir, name), collect_rows(df))


def write_panel_extract(extract_dir, row_numbers, key_header=""):
    column_names = arrow_schema("subscriber_panel").names
    lines = [
        ",".join([key_header, *column_names[1:]]),
        *[f"{row_no},5,1,0.1{',' * 35} Town ,," for row_no in row_numbers],
    ]
    extract_dir.mkdir()
    (extract_dir / "subscriber_panel.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    return str(extract_dir)


@pytest.mark.parametrize("blank", ["", '""'])
def test_load_panel_uses_unnamed_column_as_key(spark, tmp_path, blank):
    panel_df = load_panel(
        spark, write_panel_extract(tmp_path / "extract", [7, 3], blank)
    )
    assert_rows_equal(
        panel_df.select("row_no", "arpu_30d_before", "los", "city", "area"),
        [(7, 0.1, None, " Town ", None), (3, 0.1, None, " Town ", None)],
    )


@pytest.mark.parametrize("row_numbers", [[1, 1], [1, ""]])
def test_duplicate_or_null_key_leaves_stored_panel_unchanged(
    spark, tmp_path, row_numbers
):
    output_dir = str(tmp_path / "stored")
    load_panel(
        spark, write_panel_extract(tmp_path / "good", [9]), output_dir=output_dir
    )
    with pytest.raises(InvalidKeyError):
        load_panel(
            spark,
            write_panel_extract(tmp_path / "bad", row_numbers),
            output_dir=output_dir,
        )
    assert_rows_equal(
        read_table(spark, output_dir, "subscriber_panel").select("row_no"), [(9,)]
    )


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_dir(spark)
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
