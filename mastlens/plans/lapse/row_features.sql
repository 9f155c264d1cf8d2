-- The 26 lapse features that each panel row gives by itself, and its city.
-- uses: filled_panel
SELECT row_no, app_lapse, los, m0_arpu_dls, m0_app_rev, m0_app_trx, m0_app_recharge, m0_app_recharge_trx,
       m0_rev_voice, m0_trx_voice, m0_dur_voice, m0_vol_broadband,
       m0_arpu_all - (m0_arpu_dls + m0_app_rev + m0_rev_sms + m0_rev_voice) AS m0_rev_others,
       m1_arpu_all - (m1_arpu_dls + m1_app_rev + m1_rev_sms + m1_rev_voice) AS m1_rev_others,
       m1_arpu_dls - m0_arpu_dls AS m1_m0_arpu_dls,
       m1_app_rev - m0_app_rev AS m1_m0_app_rev,
       m1_app_trx - m0_app_trx AS m1_m0_app_trx,
       m1_app_recharge - m0_app_recharge AS m1_m0_app_recharge,
       m1_app_recharge_trx - m0_app_recharge_trx AS m1_m0_app_recharge_trx,
       m1_rev_voice - m0_rev_voice AS m1_m0_rev_voice,
       m1_trx_voice - m0_trx_voice AS m1_m0_trx_voice,
       m1_dur_voice - m0_dur_voice AS m1_m0_dur_voice,
       m1_vol_broadband - m0_vol_broadband AS m1_m0_vol_broadband,
       m2_arpu_all - (m2_arpu_dls + m2_rev_sms + m2_rev_voice) AS m2_rev_others,
       m2_arpu_dls - m1_arpu_dls AS m2_m1_arpu_dls,
       m2_rev_voice - m1_rev_voice AS m2_m1_rev_voice,
       m2_trx_voice - m1_trx_voice AS m2_m1_trx_voice,
       m2_dur_voice - m1_dur_voice AS m2_m1_dur_voice,
       city
FROM filled_panel
