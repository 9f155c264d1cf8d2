SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM (SELECT DISTINCT * EXCLUDE (row_no, subscriber_id) FROM subscriber_panel)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (city, region, area))))
GROUP BY measure
