-- The seven usage measures in long form, with missing values as 0.
-- uses: panel_values
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM panel_values
WHERE measure IN ('m0_vol_broadband', 'm0_app_rev', 'm0_app_trx', 'm0_trx_voice',
                  'm0_dur_voice', 'm0_arpu_dls', 'm0_app_recharge_trx')
