-- uses: site_mart_values
SELECT measure, count(*) AS row_count, q25, q50, q75,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM site_mart_values
    WHERE fence_no > 0
)
GROUP BY ALL
