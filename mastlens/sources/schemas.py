"""The declared schemas of the input tables."""

PANEL_MONTHS = ("m0", "m1", "m2")
_MONTHLY_MEASURES = (
    "arpu_all",
    "arpu_dls",
    "app_rev",
    "app_trx",
    "app_recharge",
    "app_recharge_trx",
    "rev_voice",
    "trx_voice",
    "dur_voice",
    "rev_sms",
    "trx_sms",
    "vol_broadband",
)
# m0 is the panel's reference month and m2 is two months earlier; app usage is available for m0 and m1 only.
PANEL_MEASURES = (
    "arpu_30d_before",
    "arpu_30d_after",
    "los",
    *(f"{month}_{measure}" for month in ("m0", "m1") for measure in _MONTHLY_MEASURES),
    *(
        f"m2_{measure}"
        for measure in _MONTHLY_MEASURES
        if not measure.startswith("app_")
    ),
)
SITE_FIGURES = (
    "pop",
    "cb_penetration",
    "market_share",
    "revenue_total",
    "demand_forecast",
    "site_index",
)


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "presence": "msisdn string, event_date date, lac string, ci string, feed string",
    "cell_sites": """
        lac string, ci string, lacci string, site_id string,
        kabupaten string, region_sales string, area_sales string, event_date date""",
    "recharges": """
        bnum_msisdn string, trx_date date, event_date date, ngrs_flag string, upstream_name string,
        denom bigint, trx_rech bigint, rech double""",
    "channel_ref": """
        channel_id string, channel_group string, channel_category string, channel_name string,
        merchant string, report_type string, report_group string, source_type string, event_date date""",
    "package_purchases": """
        msisdn string, trx_date date, content_id string, package_group string, package_subgroup string,
        category string, los_segment string, harga bigint, trx bigint, revenue double""",
    "outlet_sales": """
        outlet_id string, event_date date, sale_kind string, no_rs string, denom double, price double""",
    "token_map": "tokenized_msisdn string, msisdn string, event_date date",
    "control_lists": "list_name string, list_value string",
    "sites": f"""
        site_id string, regional string, kabupaten string, archetype string,
        longitude_fix double, latitude_fix double, geometry_wkt string, {_double_columns_ddl(SITE_FIGURES)}""",
    "outlets": """
        outlet_id string, site_id string, longitude double, lattitude double, pjp string,
        rech_reguler double, rech_package double, rech_vf double, rech_nsb double""",
    "minimarts": "placeid string, chain_name string, display_longitude double, display_latitude double",
    "subscriber_panel": f"""
        row_no bigint, subscriber_id bigint, app_lapse int, {_double_columns_ddl(PANEL_MEASURES)},
        city string, region string, area string""",
}

# The date column used to load, partition and filter each dated table.
DATE_COLUMNS = {
    "presence": "event_date",
    "cell_sites": "event_date",
    "recharges": "event_date",
    "channel_ref": "event_date",
    "package_purchases": "trx_date",
    "outlet_sales": "event_date",
    "token_map": "event_date",
}
# The entity id column (subscriber or outlet) of each of the four large fact tables.
FACT_ID_COLUMNS = {
    "presence": "msisdn",
    "recharges": "bnum_msisdn",
    "outlet_sales": "outlet_id",
    "package_purchases": "msisdn",
}
