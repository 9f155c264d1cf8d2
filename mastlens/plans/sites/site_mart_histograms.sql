-- uses: site_mart_values
WITH ranged AS (
    SELECT measure, value,
           min(value) OVER (PARTITION BY measure) AS low, max(value) OVER (PARTITION BY measure) AS high
    FROM site_mart_values
    WHERE fence_no > 0
)
SELECT measure, bin_no, low + bin_no * (high - low) / 10 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 10 AS upper_edge,
       count(*) FILTER (bin_no = if(low = high, 0, least(floor(10 * (value - low) / (high - low)), 9))) AS row_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin_no FROM ranged)
GROUP BY ALL
