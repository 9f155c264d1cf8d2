"""Tests for job business rules, options and restart behaviour, using small synthetic datasets."""

import logging
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from mastlens.plans.outlets import monthly_run, optimum
from mastlens.plans.outlets.activity import OUTLET_DATASET
from mastlens.plans.packages.features import site_product_features
from mastlens.plans.pilot.takeup import pilot_takeup_transactions
from mastlens.plans.recharges import composition
from mastlens.plans.recharges.channels import recharge_channel_labels
from mastlens.plans.recharges.late_loads import (
    SourceRowsDeletedError,
    open_daily_totals_table,
    recharge_late_merge,
)
from mastlens.plans.sites.mart import site_coverage_mart
from mastlens.runtime import create_local_df
from tests.support import (
    assert_rows_equal,
    make_cell_row,
    make_control_list_rows,
    collect_rows,
    make_presence_row,
    write_tables,
)

OCTOBER = date(2021, 10, 12)
NOVEMBER = date(2021, 11, 12)


def make_recharge_row(day, amount, **overrides):
    return {
        "bnum_msisdn": "s",
        "event_date": day,
        "trx_date": day,
        "trx_rech": 1,
        "rech": amount,
    } | overrides


def test_channel_labels(spark, tmp_path):
    expected = [
        (None, None, "TRADITIONAL", "OTHERS ", "OTHERS ", "OTHERS ", "OTHERS ", 1),
        ("", "XADOL", "TRADITIONAL", "DEALER", "DEALER", "AD ONLINE", "OTHERS ", 1),
        ("M", "KISELADOL1", "TRADITIONAL", "DEALER", "DEALER", "AD ONLINE", "KISEL", 1),
        (
            "NA",
            "adol",
            "TRADITIONAL",
            "OUTLET",
            "OUTLET",
            "AUTHORIZED DEALER",
            "OUTLET",
            1,
        ),
        ("U", "c1", "TRADITIONAL", "Dealer", "OTHERS", "OTHERS", "OTHERS", 1),
        ("URP", "c1", "MODERN", "OTHERS", "OTHERS", "OTHERS", "OTHERS", 1),
        ("m", "XADOL", "MODERN", "OTHERS ", "OTHERS ", "OTHERS ", "OTHERS ", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        recharges=[
            make_recharge_row(NOVEMBER, 1.0, ngrs_flag=row[0], upstream_name=row[1])
            for row in expected
        ],
        channel_ref=[
            {
                "channel_id": "c1",
                "source_type": "URP",
                "channel_name": "Outdated",
                "event_date": OCTOBER,
            },
            {
                "channel_id": "c1",
                "source_type": "URP",
                "report_type": "Dealer",
                "event_date": NOVEMBER,
            },
        ],
    )
    assert_rows_equal(recharge_channel_labels(spark, data_dir), expected)


def test_skewed_msisdn_on_both_sides_does_not_explode_join(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        recharges=[make_recharge_row(NOVEMBER, 1.0)] * 200_000,
        presence=[make_presence_row("s", NOVEMBER, "1")] * 200_000,
        cell_sites=[
            make_cell_row("1", "A"),
            make_cell_row("1", "B"),
            make_cell_row("1", "UNKNOWN"),
        ],
    )
    composition_df = composition.site_recharge_composition(spark, data_dir).select(
        "site_id", "total_rech"
    )
    assert_rows_equal(composition_df, [("A", 4e10), ("B", 4e10)])


def test_composition_rebuilds_single_month_and_reuses_saved_output(spark, tmp_path):
    def write_inputs(name, amount):
        days = (OCTOBER, NOVEMBER)
        return write_tables(
            tmp_path / name,
            recharges=[make_recharge_row(day, amount) for day in days],
            presence=[make_presence_row("s", day, "1") for day in days],
            cell_sites=[make_cell_row("1", "A", day) for day in days],
        )

    output_dir = str(tmp_path / "output")
    composition.recharge_composition(
        spark, write_inputs("first", 1.0), output_dir=output_dir
    )
    composition.recharge_composition(
        spark, write_inputs("second", 2.0), months=["202111"], output_dir=output_dir
    )
    composition_df = composition.site_recharge_composition(
        spark, "no such folder", output_dir=output_dir, reuse=True
    )
    assert_rows_equal(
        composition_df.select("yearmonth", "total_rech"),
        [("202110", 1.0), ("202111", 2.0)],
    )

    sites_only_dir = write_tables(tmp_path / "masters", sites=[{"site_id": "A"}])
    mart_df = site_coverage_mart(
        spark, sites_only_dir, month="202111", mix_dir=output_dir
    )
    assert_rows_equal(mart_df.select("site_id", "total_rech"), [("A", 2.0)])


def test_late_arriving_recharge_merge_is_idempotent(spark, tmp_path):
    rows = [
        make_recharge_row(OCTOBER, 1.0),
        make_recharge_row(NOVEMBER, 2.0, trx_date=OCTOBER),
        make_recharge_row(NOVEMBER, None, ngrs_flag=""),
    ]
    data_dir = write_tables(tmp_path, recharges=rows)
    output_dir = str(tmp_path / "output")
    recharge_late_merge(spark, data_dir, months=["202110"], output_dir=output_dir)
    for _ in range(2):
        assert_rows_equal(
            recharge_late_merge(spark, data_dir, output_dir=output_dir),
            [
                (OCTOBER, None, None, 2, 1, 2, 3.0, NOVEMBER),
                (NOVEMBER, "", None, 1, 0, 1, None, NOVEMBER),
            ],
        )
    assert open_daily_totals_table(spark, output_dir).labels() == ["202110", "202111"]


def test_reloading_open_month_merges_new_rows_and_rejects_deletions(spark, tmp_path):
    def run_load(name, *amounts):
        data_dir = write_tables(
            tmp_path / name,
            recharges=[make_recharge_row(NOVEMBER, amount) for amount in amounts],
        )
        return recharge_late_merge(spark, data_dir, output_dir=str(tmp_path)).select(
            "row_count", "total_amount"
        )

    assert_rows_equal(run_load("early", 1.0), [(1, 1.0)])
    assert_rows_equal(run_load("later", 1.0, 2.0), [(2, 3.0)])
    assert_rows_equal(run_load("unchanged", 1.0, 2.0), [(2, 3.0)])
    with pytest.raises(SourceRowsDeletedError, match="202111"):
        run_load("shrunk", 1.0)
    assert open_daily_totals_table(spark, str(tmp_path)).labels() == [
        "202111",
        "202111.1",
    ]


def test_pilot_date_range_uses_cell_mappings_from_whole_month(spark, tmp_path):
    days = [date(2021, 11, day) for day in (9, 10, 11, 12)]
    data_dir = write_tables(
        tmp_path,
        package_purchases=[{"msisdn": "s", "trx_date": day, "trx": 1} for day in days],
        presence=[make_presence_row("s", day, "1") for day in days],
        cell_sites=[make_cell_row("1", "A")],
        control_lists=make_control_list_rows(pilot_msisdn="s", pilot_site="A"),
    )
    purchases_df = pilot_takeup_transactions(
        spark, data_dir, first_day=days[1], last_day=days[2]
    )
    assert_rows_equal(
        purchases_df.select("event_date", "site_id"), [(days[1], "A"), (days[2], "A")]
    )


def test_repeat_purchases_are_counted_per_subscriber_before_aggregation(
    spark, tmp_path
):
    package = {
        "trx_date": NOVEMBER,
        "content_id": "007",
        "harga": 5_000,
        "los_segment": "03. 3-6mo",
    }
    package |= {"package_group": "01. Core", "package_subgroup": "02. Daily"}
    data_dir = write_tables(
        tmp_path,
        package_purchases=[
            package | {"msisdn": msisdn, "trx": trx}
            for msisdn, trx in zip("stuv", (2, 2, 0, 4))
        ],
        presence=[make_presence_row(msisdn, NOVEMBER, "1") for msisdn in "stu"],
        cell_sites=[make_cell_row("1", "A")],
    )
    expected = ("202111", "A", "007", "Core _ Daily", 5_000, 4, 2, 1, 4, 2, 4, 8, 5, 1)
    assert_rows_equal(site_product_features(spark, data_dir), [expected])


def test_tied_optima_duplicate_site_rows_but_count_once_in_outlet_gap(spark):
    def make_site_row(site_id, active_outlets, revenue, archetype="urban"):
        return (
            "202111",
            site_id,
            archetype,
            3,
            active_outlets,
            9,
            revenue,
            "Town",
            "North",
            None,
        )

    sites = [
        make_site_row("a", 1, 10.0),
        make_site_row("b", 3, 30.0),
        make_site_row("c", 0, 0.0),
    ]
    sites += [make_site_row("d", 2, 99.0, "0"), make_site_row("e", 0, 0.0, "rural")]
    labels_df = optimum.label_sites(
        create_local_df(spark, sites, OUTLET_DATASET.schema)
    )
    assert_rows_equal(
        labels_df.select("site_id", "optimum_outlet", "outlet_sub_category"),
        [
            ("a", 1, "Optimum Outlet Rev Below Avg"),
            ("a", 3, "Non Optimum Outlet Rev Below Avg"),
            ("b", 1, "Optimum Outlet Rev Above Avg"),
            ("b", 3, "Optimum Outlet Rev Above Avg"),
            ("c", 1, "Non Optimum Outlet Rev Below Avg"),
            ("c", 3, "Non Optimum Outlet Rev Below Avg"),
            ("e", 0, "Optimum Outlet Rev Below Avg"),
        ],
    )
    assert_rows_equal(
        optimum.aggregate_gaps_by_region(labels_df)
        .groupBy()
        .sum("site_count", "missing_outlets"),
        [(4, 1)],
    )


def test_monthly_run_resumes_after_failure_and_preserves_other_partitions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        sites=[{"site_id": "007", "archetype": "urban"}],
        outlets=[{"outlet_id": "o", "site_id": "007"}],
        outlet_sales=[
            {"outlet_id": "o", "event_date": day, "sale_kind": "regular", "denom": 5.0}
            for day in (
                OCTOBER,
                date(2021, 11, 1),
                date(2021, 11, 30),
                date(2021, 12, 1),
            )
        ],
        cell_sites=[
            make_cell_row("1", "007", date(2021, 10, 1), "null"),
            *[make_cell_row("1", "007", date(2021, 9, 30), "Old")] * 2,
        ],
    )
    output_dir = str(tmp_path / "output")

    def run_job(run_date, input_dir=data_dir):
        labels_df = monthly_run.monthly_outlet_run(
            spark, input_dir, run_date=run_date, output_dir=output_dir
        )
        return collect_rows(
            labels_df.select("periode", "site_id", "kabupaten", "area_sales", "avg_rev")
        )

    assert run_job(date(2021, 11, 30)) == [("202110", "007", "Old", None, 0.0)]
    october_files = sorted(Path(output_dir).glob("*/month=202110/*"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(optimum, "label_sites", lambda dataset: 1 / 0)
        run_job(date(2021, 12, 31))

    expected_november = [("202111", "007", "null", None, 10.0)]
    assert (
        run_job(date(2021, 12, 31), "the inputs are not read again")
        == expected_november
    )
    assert run_job(date(2021, 12, 1)) == expected_november
    assert sorted(Path(output_dir).glob("*/month=202110/*")) == october_files
    log = "".join(monthly_run.open_run_log(spark, output_dir, "202111").entries())
    assert [
        log.count(text) for text in ("started", "ERROR", "Resuming", "Labels published")
    ] == [3, 1, 1, 2]


def test_mart_logs_input_counts_and_assigns_outlets_to_both_colocated_sites(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "mastlens")

    def make_site_row(site_id, lon):
        polygon_wkt = (
            f"POLYGON (({lon - 0.1} 0.9, {lon + 0.1} 0.9, {lon} 1.1, {lon - 0.1} 0.9))"
        )
        return {
            "site_id": site_id,
            "longitude_fix": lon,
            "latitude_fix": 1.0,
            "geometry_wkt": polygon_wkt,
        }

    def make_outlet_row(lon, route, nsb_revenue=1.0):
        revenues = {
            "rech_reguler": 1.0,
            "rech_package": 1.0,
            "rech_vf": 1.0,
            "rech_nsb": nsb_revenue,
        }
        return {
            "outlet_id": "o",
            "longitude": lon,
            "lattitude": 1.0,
            "pjp": route,
        } | revenues

    outlets = [
        make_outlet_row(1.0, "PJP"),
        make_outlet_row(1.0, "NON PJP", None),
        make_outlet_row(1.0, None),
    ]
    outlets += [make_outlet_row(2.0, None), make_outlet_row(0.0, "PJP")]
    data_dir = write_tables(
        tmp_path,
        sites=[
            make_site_row("a", 1.0),
            make_site_row("twin", 1.0),
            make_site_row("b", 2.0),
        ],
        outlets=outlets,
    )
    mart_df = site_coverage_mart(spark, data_dir).select(
        "site_id", "total_outlet", "out_active", "total_rev_out"
    )
    assert_rows_equal(
        mart_df, [("a", 2, 2, 4.0), ("twin", 2, 2, 4.0), ("b", 0, 0, 0.0)]
    )
    assert (
        "Left out 1 of 5 outlet rows" in caplog.text
        and "outlets: 5 rows" in caplog.text
    )
