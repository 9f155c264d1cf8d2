-- uses: site_outlet_dataset
WITH selling AS (
    SELECT *, rev_active_traditional_channel / active_outlet_num AS avg_rev
    FROM site_outlet_dataset
    WHERE archetype <> '0' AND active_outlet_num > 0
), measured AS (
    SELECT periode, site_id, value,
           quantile_cont(value, 0.25::DOUBLE) OVER (PARTITION BY periode, measure) AS low,
           quantile_cont(value, 0.90::DOUBLE) OVER (PARTITION BY periode, measure) AS high
    FROM selling UNPIVOT (value FOR measure IN (
        outlet_num, active_outlet_num, trx_active_traditional_channel, rev_active_traditional_channel, avg_rev))
), outliers AS (
    FROM measured WHERE value NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
), averages AS (
    SELECT periode, kabupaten, archetype, active_outlet_num AS optimum_outlet,
           avg(avg_rev) AS mean_avg_rev, count(*) AS site_count
    FROM selling ANTI JOIN outliers USING (periode, site_id)
    WHERE kabupaten IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (best)
FROM (SELECT *, max(mean_avg_rev) OVER (PARTITION BY periode, kabupaten, archetype) AS best FROM averages)
WHERE best - mean_avg_rev <= 1e-9 * abs(best)
