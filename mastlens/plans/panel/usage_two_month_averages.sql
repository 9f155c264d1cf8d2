-- uses: filled_panel
SELECT row_no,
       (m0_vol_broadband + m1_vol_broadband) / 2 AS avg_vol_broadband,
       (m0_app_rev + m1_app_rev) / 2 AS avg_app_rev,
       (m0_app_trx + m1_app_trx) / 2 AS avg_app_trx,
       (m0_dur_voice + m1_dur_voice) / 2 AS avg_dur_voice,
       (m0_trx_voice + m1_trx_voice) / 2 AS avg_trx_voice,
       (m0_arpu_dls + m1_arpu_dls) / 2 AS avg_arpu_dls,
       (m0_app_recharge_trx + m1_app_recharge_trx) / 2 AS avg_app_recharge_trx
FROM filled_panel
