-- The Mann-Whitney statistic, with tied values sharing their mean rank.
-- uses: panel_values
SELECT measure, count(value) FILTER (app_lapse = 1) AS positives, count(value) - positives AS negatives,
       (sum(mean_rank) FILTER (app_lapse = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM panel_values
    WINDOW by_value AS (PARTITION BY measure ORDER BY value NULLS LAST)
)
GROUP BY measure
