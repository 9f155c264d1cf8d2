-- uses: panel_outcomes
SELECT outcome, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS percent_of_rows,
       count(*) FILTER (app_lapse = 1) AS lapsed, count(*) FILTER (app_lapse = 0) AS stayed,
       lapsed / row_count AS lapse_share, lapsed / nullif(stayed, 0) AS lapse_ratio
FROM panel_outcomes
GROUP BY outcome
