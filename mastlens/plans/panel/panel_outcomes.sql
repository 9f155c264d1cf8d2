-- What cleaning does with each panel row.
-- uses: ranked_panel, filled_panel
SELECT f.*, CASE
    WHEN row_no > first_row_no THEN 'duplicate'
    WHEN raw_los IS NULL THEN 'null_los'
    WHEN city IS NULL THEN 'null_city'
    WHEN los = 9320 THEN 'placeholder_los'
    WHEN m0_arpu_dls < 0 OR m1_arpu_dls < 0 OR m2_arpu_dls < 0 OR m2_arpu_all < 0 THEN 'negative_arpu'
    WHEN arpu_30d_after = 0 AND app_lapse = 0 THEN 'stayed_without_revenue'
    WHEN m0_app_rev = 0 AND app_lapse = 1 THEN 'lapsed_without_purchase'
    WHEN los = 0 AND (m1_arpu_all > 0 OR m2_arpu_all > 0) THEN 'new_with_history'
    ELSE 'kept' END AS outcome
FROM filled_panel f
JOIN (SELECT row_no, first_row_no, los AS raw_los FROM ranked_panel) USING (row_no)
