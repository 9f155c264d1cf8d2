-- uses: usage_values
WITH boxes AS (
    SELECT app_lapse, measure, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75
    FROM usage_values
    GROUP BY ALL
)
SELECT app_lapse, measure, count(*) AS row_count, q25, q50, q75,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM usage_values JOIN boxes USING (app_lapse, measure)
)
GROUP BY ALL
