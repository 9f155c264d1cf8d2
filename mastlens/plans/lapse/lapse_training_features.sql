-- uses: row_features, lapse_clean_panel
SELECT * EXCLUDE (city), avg((app_lapse = 1)::INTEGER) OVER (PARTITION BY city) AS city_lapse_rate
FROM row_features SEMI JOIN lapse_clean_panel USING (row_no)
