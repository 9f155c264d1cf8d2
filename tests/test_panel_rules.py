"""Tests for the panel's cleaning rules and features, using synthetic rows and hand-computed expected values."""

from mastlens.plans.lapse.features import (
    lapse_scoring_features,
    lapse_training_features,
)
from mastlens.plans.panel.cleaning import (
    lapse_clean_panel,
    lapse_cleaning_funnel,
    panel_revenue_mismatches,
)
from mastlens.plans.panel.profile import panel_sanity_counts
from mastlens.plans.panel.usage import usage_two_month_averages
from tests.support import assert_rows_equal, write_tables

VALID_ROW = {
    "app_lapse": 0,
    "arpu_30d_after": 1,
    "m0_app_rev": 1,
    "m0_arpu_all": 10,
    "los": 5,
    "city": "A",
}
CLEANING_CASES = [
    ("kept", {}),
    ("duplicate", {}),
    ("kept", {"m1_arpu_all": 0}),
    ("null_los", {"los": None, "city": None}),
    ("duplicate", {"los": None, "city": None}),
    ("null_city", {"city": None, "los": 9320}),
    ("placeholder_los", {"los": 9320, "m0_arpu_dls": -1}),
    ("kept", {"los": 9321}),
    ("negative_arpu", {"m0_arpu_dls": -1, "arpu_30d_after": 0}),
    ("negative_arpu", {"m1_arpu_dls": -1}),
    ("negative_arpu", {"m2_arpu_dls": -1}),
    ("negative_arpu", {"m2_arpu_all": -1, "app_lapse": 1}),
    ("kept", {"m0_arpu_all": -1, "m1_arpu_all": -1}),
    ("stayed_without_revenue", {"arpu_30d_after": None, "app_lapse": None}),
    ("kept", {"arpu_30d_after": 0, "app_lapse": 1}),
    (
        "lapsed_without_purchase",
        {"m0_app_rev": None, "app_lapse": 1, "los": 0, "m1_arpu_all": 1},
    ),
    ("kept", {"m0_app_rev": 0, "m0_arpu_all": 0}),
    ("new_with_history", {"los": 0, "m1_arpu_all": 1}),
    ("new_with_history", {"los": 0, "m2_arpu_all": 1}),
    ("kept", {"los": 0}),
]
# Values of each measure for the current month (m0) and up to two previous months (m1, m2).
USAGE = {
    "arpu_all": (1000, 2000, 4000),
    "arpu_dls": (100, 110, 130),
    "app_rev": (20, 23),
    "app_trx": (2, 6),
    "app_recharge": (50, 55),
    "app_recharge_trx": (1, 7),
    "rev_voice": (300, 307, 328),
    "trx_voice": (30, 38, 60),
    "dur_voice": (600, 609, 632),
    "rev_sms": (4, 8, 16),
    "trx_sms": (9, 99, 999),
    "vol_broadband": (700, 689, 5),
}
ACTIVE_USAGE_ROW = {
    f"m{month}_{name}": value
    for name, values in USAGE.items()
    for month, value in enumerate(values)
}


def write_panel(data_dir, overrides):
    rows = [
        VALID_ROW | override | {"row_no": row_no, "subscriber_id": row_no % 2}
        for row_no, override in enumerate(overrides)
    ]
    return write_tables(data_dir, subscriber_panel=rows)


def test_rows_are_dropped_by_first_failing_rule(spark, tmp_path):
    data_dir = write_panel(tmp_path, [override for _, override in CLEANING_CASES])
    expected_rows = [
        (row_no, 0.0)
        for row_no, (outcome, _) in enumerate(CLEANING_CASES)
        if outcome == "kept"
    ]
    assert_rows_equal(
        lapse_clean_panel(spark, data_dir).select("row_no", "m2_rev_sms"), expected_rows
    )
    assert_rows_equal(
        lapse_cleaning_funnel(spark, data_dir),
        [
            ("duplicate", 2, 10.0, 0, 2, 0.0, 0.0),
            ("null_los", 1, 5.0, 0, 1, 0.0, 0.0),
            ("null_city", 1, 5.0, 0, 1, 0.0, 0.0),
            ("placeholder_los", 1, 5.0, 0, 1, 0.0, 0.0),
            ("negative_arpu", 4, 20.0, 1, 3, 1 / 4, 1 / 3),
            ("stayed_without_revenue", 1, 5.0, 0, 1, 0.0, 0.0),
            ("lapsed_without_purchase", 1, 5.0, 1, 0, 1.0, None),
            ("new_with_history", 2, 10.0, 0, 2, 0.0, 0.0),
            ("kept", 7, 35.0, 1, 6, 1 / 7, 1 / 6),
        ],
    )


def test_revenue_mismatch_is_flagged_only_when_items_exceed_total(spark, tmp_path):
    overrides = [
        {"m0_rev_voice": 5, "m0_rev_sms": 4},
        {"m0_rev_voice": 5, "m0_rev_sms": 5},
        {"m0_rev_voice": 11, "m1_rev_sms": 1},
        {"m0_rev_sms": 11, "m1_app_rev": 1, "m2_rev_voice": 1},
        {"m0_app_rev": 11, "m1_rev_voice": 1, "m2_rev_sms": 1},
        {"m0_app_rev": 11, "los": 9320},
    ]
    assert_rows_equal(
        panel_revenue_mismatches(spark, write_panel(tmp_path, overrides)),
        [
            (1, 1, 1, ["m0_sum"]),
            (2, 0, 4, ["m0_sum", "m0_voice", "m1_sms", "m1_sum"]),
            (3, 1, 6, ["m0_sms", "m0_sum", "m1_app", "m1_sum", "m2_sum", "m2_voice"]),
            (4, 0, 6, ["m0_app", "m0_sum", "m1_sum", "m1_voice", "m2_sms", "m2_sum"]),
        ],
    )


def test_sanity_counts_distinguish_null_from_zero_and_count_each_row_once(
    spark, tmp_path
):
    overrides = (
        [{"m0_app_trx": 0}]
        + [{"m1_app_trx": 0}] * 2
        + [{"m0_app_rev": 0}] * 3
        + [{"m0_vol_broadband": 0}] * 4
    )
    overrides += [
        {"los": None, "city": None},
        {"los": 9320, "city": None},
        {"m0_arpu_dls": -1, "m2_arpu_dls": -1},
    ]
    overrides += [
        {"m1_arpu_dls": -1, "m0_arpu_all": -1},
        {"m1_arpu_all": -1},
        {"m2_arpu_all": -1},
    ]
    assert_rows_equal(
        panel_sanity_counts(spark, write_panel(tmp_path, overrides)),
        [(16, 1, 2, 3, 4, 1, 2, 1, 2, 3)],
    )


def test_computes_all_27_training_and_scoring_features(spark, tmp_path):
    overrides = [
        {"app_lapse": 1},
        {"app_lapse": 1, "los": 9320},
        {"app_lapse": 1, "city": None},
        {"city": "0"},
    ]
    data_dir = write_panel(tmp_path, [ACTIVE_USAGE_ROW, *overrides])
    expected = {
        **{"row_no": 0, "app_lapse": 0, "los": 5},
        **{
            "m0_arpu_dls": 100,
            "m0_app_rev": 20,
            "m0_app_trx": 2,
            "m0_app_recharge": 50,
            "m0_app_recharge_trx": 1,
        },
        **{
            "m0_rev_voice": 300,
            "m0_trx_voice": 30,
            "m0_dur_voice": 600,
            "m0_vol_broadband": 700,
        },
        **{"m0_rev_others": 576, "m1_rev_others": 1552, "m2_rev_others": 3526},
        **{
            "m1_m0_arpu_dls": 10,
            "m1_m0_app_rev": 3,
            "m1_m0_app_trx": 4,
            "m1_m0_app_recharge": 5,
        },
        **{
            "m1_m0_app_recharge_trx": 6,
            "m1_m0_rev_voice": 7,
            "m1_m0_trx_voice": 8,
            "m1_m0_dur_voice": 9,
        },
        **{"m1_m0_vol_broadband": -11},
        **{
            "m2_m1_arpu_dls": 20,
            "m2_m1_rev_voice": 21,
            "m2_m1_trx_voice": 22,
            "m2_m1_dur_voice": 23,
        },
    }
    training = {
        row.row_no: row.asDict()
        for row in lapse_training_features(spark, data_dir).collect()
    }
    scoring = {
        row.row_no: row.asDict()
        for row in lapse_scoring_features(spark, data_dir).collect()
    }
    assert {row_no: row.pop("city_lapse_rate") for row_no, row in training.items()} == {
        0: 1 / 2,
        1: 1 / 2,
        4: 0,
    }
    assert [scoring[row_no].pop("city_lapse_rate") for row_no in range(5)] == [
        2 / 3
    ] * 3 + [1 / 2] * 2
    assert training[0] == scoring[0] == expected


def test_two_month_average_treats_missing_month_as_zero(spark, tmp_path):
    averages_df = usage_two_month_averages(
        spark, write_panel(tmp_path, [ACTIVE_USAGE_ROW, {"m1_arpu_dls": -3}])
    )
    expected = [
        (0, 694.5, 21.5, 4.0, 604.5, 34.0, 105.0, 4.0),
        (1, 0.0, 0.5, 0.0, 0.0, 0.0, -1.5, 0.0),
    ]
    assert_rows_equal(averages_df, expected)
