-- uses: ranked_panel
SELECT row_no, subscriber_id, first_row_no, group_size,
       row_number() OVER (ORDER BY app_lapse, arpu_30d_before, arpu_30d_after, los, m0_arpu_all, m0_arpu_dls,
                          m0_app_rev, m0_app_trx, m0_app_recharge, m0_app_recharge_trx, row_no) AS sort_position
FROM ranked_panel
WHERE group_size > 1
