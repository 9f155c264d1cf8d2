SELECT count(*) AS row_count,
       count(*) FILTER (m0_app_trx = 0) AS zero_m0_app_trx,
       count(*) FILTER (m1_app_trx = 0) AS zero_m1_app_trx,
       count(*) FILTER (m0_app_rev = 0) AS zero_m0_app_rev,
       count(*) FILTER (m0_vol_broadband = 0) AS zero_m0_vol_broadband,
       count(*) - count(los) AS null_los,
       count(*) - count(city) AS null_city,
       count(*) FILTER (los = 9320) AS placeholder_los,
       count(*) FILTER (m0_arpu_dls < 0 OR m1_arpu_dls < 0 OR m2_arpu_dls < 0) AS negative_arpu_dls,
       count(*) FILTER (m0_arpu_all < 0 OR m1_arpu_all < 0 OR m2_arpu_all < 0) AS negative_arpu_all
FROM subscriber_panel
