-- uses: site_coverage_mart
WITH measures AS (
    SELECT site_id, count_idm + count_alfa AS stores, demand_forecast, site_index, pop, market_share,
           rech_traditional / nullif(total_rech, 0) AS traditional_share
    FROM site_coverage_mart
), quartered AS (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY measure) AS q
    FROM measures UNPIVOT INCLUDE NULLS (
        value FOR measure IN (demand_forecast, site_index, pop, market_share, traditional_share))
), banded AS (
    SELECT *, coalesce(1 + (value > q[1])::INTEGER + (value > q[2])::INTEGER + (value > q[3])::INTEGER, 4) AS band,
           if(measure IN ('market_share', 'traditional_share'), 5 - band, band) AS score
    FROM quartered
)
SELECT site_id,
       max(score) FILTER (measure = 'demand_forecast') AS demand_forecast_score,
       max(score) FILTER (measure = 'site_index') AS site_index_score,
       max(score) FILTER (measure = 'pop') AS population_score,
       max(score) FILTER (measure = 'market_share') AS market_share_score,
       max(score) FILTER (measure = 'traditional_share') AS rech_traditional_score,
       if(stores = 0, 2, 1) AS minimart_score,
       (sum(score) + minimart_score) / 22 AS matrix_scoring
FROM banded
GROUP BY site_id, stores
