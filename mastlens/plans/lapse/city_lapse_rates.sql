-- uses: lapse_clean_panel
SELECT city, count(*) AS subscribers, count(*) FILTER (app_lapse = 1) AS lapsed, subscribers - lapsed AS stayed,
       lapsed / subscribers AS city_lapse_rate
FROM lapse_clean_panel
GROUP BY city
