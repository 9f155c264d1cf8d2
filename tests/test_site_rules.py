"""Tests for site attribution rules, using synthetic data and hand-computed expected values."""

import math
from datetime import date

import pytest

from mastlens.plans.network.cells import cell_key_conflicts
from mastlens.plans.outlets.resellers import voucher_dealer_audit
from mastlens.plans.packages.peers import site_purchase_vectors
from mastlens.plans.pilot.takeup import pilot_subscriber_sites, pilot_takeup_rate
from mastlens.plans.recharges.composition import recharge_attribution_audit
from mastlens.plans.sites.coverage import outlets_in_several_sites, site_minimart_counts
from mastlens.plans.sites.decision import (
    decision_matrix_summary,
    site_decision_summary,
    sites_per_archetype,
)
from mastlens.plans.sites.mart import site_area_mart
from mastlens.plans.sites.reconciliation import outlet_site_reconciliation
from tests.support import (
    assert_rows_equal,
    make_cell_row,
    make_presence_row,
    write_tables,
)

DAY = date(2021, 12, 6)
NEXT_DAY = date(2021, 12, 7)


def make_control_list_entries(list_name, *values):
    return [{"list_name": list_name, "list_value": value} for value in values]


@pytest.fixture(scope="module")
def network_dir(spark, tmp_path_factory):
    """Write network tables with a cell key collision and an unmapped cell.

    Cell 7-1 maps to site A. Cells 7-23 and 72-3 concatenate to the same key but map to
    sites B and A respectively. Cell 7-9 has no known site.
    """

    def make_purchase_row(msisdn, trx_date, trx, content_id, subgroup):
        labels = {
            "los_segment": "03. 3-6mo",
            "package_group": "01. Core",
            "package_subgroup": subgroup,
        }
        return labels | {
            "msisdn": msisdn,
            "trx_date": trx_date,
            "trx": trx,
            "content_id": content_id,
            "harga": 20_000,
        }

    subscriber_cells = [
        ("one", "1"),
        ("two", "23"),
        ("two", "23"),
        ("lost", "9"),
        ("idle", "1"),
        ("unlisted", "23"),
    ]
    recharge_amounts = [
        ("one", 1.0),
        ("one", None),
        ("two", 10.0),
        ("lost", 100.0),
        ("absent", 1000.0),
        (None, 1000.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        cell_sites=[
            *[
                make_cell_row("1", "A", DAY),
                make_cell_row("1", "A", NEXT_DAY),
                make_cell_row("1", "null", DAY),
                make_cell_row("9", "UNKNOWN", DAY),
            ],
            *[
                make_cell_row("23", "B", DAY),
                make_cell_row("3", "A", DAY) | {"lac": "72"},
                make_cell_row("1", "B", date(2021, 11, 30)),
            ],
        ],
        presence=[
            make_presence_row(msisdn, DAY, ci) for msisdn, ci in subscriber_cells
        ],
        recharges=[
            {"bnum_msisdn": msisdn, "event_date": DAY, "rech": amount}
            for msisdn, amount in recharge_amounts
        ],
        control_lists=make_control_list_entries(
            "pilot_msisdn", "one", "two", "two", "lost", "idle", "absent"
        )
        + make_control_list_entries("pilot_site", "A"),
        package_purchases=[
            make_purchase_row("one", DAY, 1, "p", "02. Big Data"),
            make_purchase_row("one", DAY, 10, "q", "02. BigData"),
            make_purchase_row("one", DAY, 100, "r", "unnumbered"),
            make_purchase_row("two", DAY, 0, "p", "02. Big Data"),
            make_purchase_row("idle", NEXT_DAY, 1, "p", "02. Big Data"),
        ],
    )


def test_colliding_cell_keys_are_reported_as_conflict(spark, network_dir):
    assert_rows_equal(
        cell_key_conflicts(spark, network_dir), [("202112", "723", 2, ["A", "B"], 2, 3)]
    )


def test_recharge_is_attributed_once_per_presence_row_and_site(spark, network_dir):
    expected = [
        ("once", 2, 1.0, 1.0),
        ("several", 1, 10.0, 40.0),
        ("no_site", 1, 100.0, 0.0),
    ]
    audit_df = recharge_attribution_audit(spark, network_dir).drop("yearmonth")
    assert_rows_equal(audit_df, [*expected, ("no_presence", 2, 2000.0, 0.0)])


def test_pilot_subscriber_sites_include_non_pilot_and_unknown_sites(spark, network_dir):
    expected = [("one", "A"), ("two", "A"), ("two", "B"), ("lost", None), ("idle", "A")]
    assert_rows_equal(
        pilot_subscriber_sites(spark, network_dir).drop("yearmonth"), expected
    )


def test_takeup_excludes_failed_purchases_and_days_without_presence(spark, network_dir):
    assert_rows_equal(
        pilot_takeup_rate(spark, network_dir), [("202112", "A", 3, 1, 1 / 3)]
    )


def test_categories_ignore_spaces_and_totals_include_uncategorised_purchases(
    spark, network_dir
):
    vectors_df = site_purchase_vectors(spark, network_dir)
    expected_totals = [
        ("A", "package_purchased", 3),
        ("A", "tot_trx", 111),
        ("B", "package_purchased", 1),
        ("B", "tot_trx", 0),
    ]
    assert_rows_equal(
        vectors_df.filter("kind != 'price'").drop("kind"),
        [*expected_totals, ("A", "Core_BigData", 11)],
    )
    assert_rows_equal(
        vectors_df.filter("kind = 'price'").select("site_id", "amount"), [("A", 11)]
    )


def test_voucher_audit_uses_latest_token_snapshot(spark, tmp_path):
    token_msisdns = [
        ("a", "62811"),
        ("a", "0812"),
        ("b", "0811"),
        ("c", "812"),
        ("d", "+62811"),
        ("e", None),
    ]
    token_rows = [
        {"tokenized_msisdn": token, "msisdn": msisdn, "event_date": NEXT_DAY}
        for token, msisdn in token_msisdns
    ]
    sales = zip(
        ["a", "b", "c", "d", "e", "old", None], [1.0, 2.0, 4.0, 8.0, None, 16.0, 32.0]
    )
    data_dir = write_tables(
        tmp_path,
        token_map=[
            *token_rows,
            {"tokenized_msisdn": "old", "msisdn": "62811", "event_date": DAY},
        ],
        control_lists=make_control_list_entries("dealer_msisdn", "62811", "62812"),
        outlet_sales=[
            {"sale_kind": "voucher", "event_date": DAY, "no_rs": token, "denom": amount}
            for token, amount in sales
        ],
    )
    expected = [
        ("dealer", 1, 1.0),
        ("dealer_other_spelling", 2, 6.0),
        ("reseller", 2, 8.0),
        ("unresolved", 2, 48.0),
    ]
    assert_rows_equal(voucher_dealer_audit(spark, data_dir).drop("periode"), expected)


@pytest.fixture(scope="module")
def town_dir(spark, tmp_path_factory):
    """Write two square sites, about 450 m wide, sharing an edge at longitude 10.002, and a site with no polygon."""

    def make_square_site_row(site_id, west, centre, east, population):
        wkt = f"POLYGON (({west} 0.998, {east} 0.998, {east} 1.002, {west} 1.002, {west} 0.998))"
        geometry_fields = {
            "longitude_fix": centre,
            "latitude_fix": 1.0,
            "geometry_wkt": wkt,
        }
        return geometry_fields | {
            "site_id": site_id,
            "kabupaten": "town",
            "archetype": "urban",
            "pop": population,
        }

    def make_outlet_row(outlet_id, longitude, route, revenue):
        revenue_fields = {
            "rech_reguler": revenue,
            "rech_package": 1.0,
            "rech_vf": 2.0,
            "rech_nsb": 3.0,
        }
        return revenue_fields | {
            "outlet_id": outlet_id,
            "longitude": longitude,
            "lattitude": 1.0,
            "pjp": route,
        }

    def make_minimart_row(place_id, longitude, chain):
        return {
            "placeid": place_id,
            "display_longitude": longitude,
            "display_latitude": 1.0,
            "chain_name": chain,
        }

    return write_tables(
        tmp_path_factory.mktemp("town"),
        sites=[
            make_square_site_row("W", 9.998, 10.0, 10.002, 100.0),
            make_square_site_row("E", 10.002, 10.004, 10.006, 200.0),
            {"site_id": "X", "archetype": "0", "pop": 300.0},
        ],
        outlets=[
            make_outlet_row("edge", 10.002, "PJP", 10.0),
            *[make_outlet_row("twice", 10.0, "NON PJP", 100.0)] * 2,
            make_outlet_row("moved", 10.0, "pjp", 1.0),
            make_outlet_row("moved", 10.004, "PJP", None),
            make_outlet_row("nearby", 9.993, "PJP", 1000.0),
        ],
        minimarts=[
            *[make_minimart_row("a", 9.993, "Indomaret")] * 2,
            *[
                make_minimart_row("b", 10.0, "ALFAMART"),
                make_minimart_row("c", 10.0, "Alfamart"),
                make_minimart_row(None, 10.0, "ALFAMART"),
            ],
            make_minimart_row("far", 9.99, "ALFAMART"),
        ],
    )


def test_outlet_on_shared_edge_or_with_two_locations_matches_both_sites(
    spark, town_dir
):
    assert_rows_equal(
        outlets_in_several_sites(spark, town_dir),
        [("edge", 2, ["E", "W"]), ("moved", 2, ["E", "W"])],
    )


def test_minimart_counts_use_1km_radius_and_exact_chain_name(spark, town_dir):
    assert_rows_equal(
        site_minimart_counts(spark, town_dir), [("W", 2, 1), ("E", 0, 1), ("X", 0, 0)]
    )


def test_area_mart_aggregates_outlets_by_route(spark, town_dir):
    columns = [
        "site_id",
        "total_outlet",
        "out_pjp",
        "out_active",
        "total_rev_out",
        "rev_out_pjp",
    ]
    expected = [
        ("W", 5, 3, 5, 1234.0, 1022.0),
        ("E", 4, 2, 4, 228.0, 16.0),
        ("X", 0, 0, 0, 0.0, 0.0),
    ]
    assert_rows_equal(site_area_mart(spark, town_dir).select(columns), expected)


def test_sites_are_counted_per_archetype(spark, town_dir):
    assert_rows_equal(
        sites_per_archetype(spark, town_dir), [("urban", 2, 1), (None, 1, 0)]
    )


def test_decision_matrix_summary_statistics(spark, town_dir):
    population_df = site_decision_summary(spark, town_dir).filter(
        "measure = 'population'"
    )
    assert_rows_equal(
        population_df,
        [("population", 3, 200.0, 100.0, 100.0, 150.0, 200.0, 250.0, 300.0)],
    )


def test_reconciliation_assigns_status_and_site_and_overwrites_previous_output(
    spark, tmp_path
):
    square_wkt = "POLYGON ((9.99 0.99, 10.01 0.99, 10.01 1.01, 9.99 1.01, 9.99 0.99))"
    site_geometries = [
        ("B", 10.0, square_wkt),
        ("A", 10.0, square_wkt),
        ("bare", 10.003, None),
        ("nowhere", None, square_wkt),
    ]
    outlet_assignments = [
        ("B", 10.002),
        ("bare", 10.002),
        (None, 10.002),
        (None, 10.002),
        ("A", 110.003),
        ("A", 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        sites=[
            {
                "site_id": site_id,
                "longitude_fix": lon,
                "latitude_fix": 1.0,
                "geometry_wkt": wkt,
            }
            for site_id, lon, wkt in site_geometries
        ],
        outlets=[
            {
                "outlet_id": "shop",
                "site_id": site_id,
                "longitude": lon,
                "lattitude": 1.0,
            }
            for site_id, lon in outlet_assignments
        ],
    )
    spark.range(1).write.parquet(str(tmp_path / "outlet_site_reconciliation"))
    result_df = outlet_site_reconciliation(spark, data_dir, output_dir=str(tmp_path))
    near_metres, far_metres = (
        6_378_137 * math.radians(degrees) for degrees in (0.002, 100)
    )
    expected = [
        (2, "confirmed", "B", near_metres),
        *[(2, "elsewhere", "A", near_metres)] * 3,
        (0, "uncovered", "bare", far_metres),
    ]
    assert_rows_equal(
        result_df.select(result_df.columns[4:]),
        [*expected, (0, "no_location", None, None)],
    )
