-- uses: lapse_clean_panel
WITH checks AS (
    SELECT row_no, subscriber_id,
           m0_rev_voice > m0_arpu_all AS m0_voice, m0_rev_sms > m0_arpu_all AS m0_sms,
           m0_app_rev > m0_arpu_all AS m0_app, m0_rev_voice + m0_rev_sms + m0_app_rev > m0_arpu_all AS m0_sum,
           m1_rev_voice > m1_arpu_all AS m1_voice, m1_rev_sms > m1_arpu_all AS m1_sms,
           m1_app_rev > m1_arpu_all AS m1_app, m1_rev_voice + m1_rev_sms + m1_app_rev > m1_arpu_all AS m1_sum,
           m2_rev_voice > m2_arpu_all AS m2_voice, m2_rev_sms > m2_arpu_all AS m2_sms,
           m2_rev_voice + m2_rev_sms > m2_arpu_all AS m2_sum
    FROM lapse_clean_panel
)
SELECT row_no, subscriber_id, count(*)::INTEGER AS rule_count, list(rule ORDER BY rule) AS broken_rules
FROM (UNPIVOT checks ON COLUMNS('^m\d_') INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
