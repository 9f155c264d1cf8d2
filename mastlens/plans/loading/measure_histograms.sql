WITH measured AS (
    SELECT measure, coalesce(value, 0) AS value
    FROM sites UNPIVOT INCLUDE NULLS (value FOR measure IN (pop, revenue_total, demand_forecast, site_index))
    UNION ALL
    SELECT 'los', los FROM subscriber_panel WHERE los IS NOT NULL
), ranged AS (
    SELECT *, min(value) OVER (PARTITION BY measure) AS low, max(value) OVER (PARTITION BY measure) AS high
    FROM measured
)
SELECT measure, bin_no, low + bin_no * (high - low) / 10 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 10 AS upper_edge,
       count(*) FILTER (bin_no = if(low = high, 0, least(floor(10 * (value - low) / (high - low)), 9))) AS row_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin_no FROM ranged)
GROUP BY ALL
