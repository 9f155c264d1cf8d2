-- uses: usage_values
SELECT row_no, measure, value AS raw_value,
       if(low = high, 0, (value - low) / (high - low)) AS minmax_value,
       if(low = high, 0, (value - mean) / deviation) AS standard_value
FROM usage_values
JOIN (
    SELECT measure, min(value) AS low, max(value) AS high, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM usage_values
    GROUP BY measure
) USING (measure)
