-- uses: site_mart_values
SELECT site_id, NOT bool_or(outside) AS kept,
       coalesce(list(measure ORDER BY fence_no) FILTER (outside), []) AS outside_columns
FROM (
    SELECT *, value NOT BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS outside
    FROM site_mart_values
    WHERE fence_no > 0
)
GROUP BY site_id
