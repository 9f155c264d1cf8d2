-- uses: outlet_monthly_activity
WITH site_months AS (
    SELECT site_id, archetype,
           unnest((SELECT list(DISTINCT strftime(event_date, '%Y%m')) FROM outlet_sales)) AS periode
    FROM sites
), totals AS (
    SELECT s.periode, s.site_id, s.archetype,
           count(o.outlet_id) AS outlet_num, count(a.outlet_id) AS active_outlet_num,
           coalesce(sum(a.total_trx), 0)::BIGINT AS trx_active_traditional_channel,
           coalesce(sum(a.total_rev), 0) AS rev_active_traditional_channel
    FROM site_months s
    LEFT JOIN (SELECT DISTINCT site_id, outlet_id FROM outlets) o ON o.site_id = s.site_id
    LEFT JOIN (FROM outlet_monthly_activity WHERE active) a ON a.outlet_id = o.outlet_id AND a.periode = s.periode
    GROUP BY ALL
), votes AS (
    SELECT periode, site_id, kabupaten, region_sales, area_sales, count(*) AS votes
    FROM (
        SELECT *, unnest([strftime(event_date, '%Y%m'), strftime(event_date + INTERVAL 1 MONTH, '%Y%m')]) AS periode
        FROM cell_sites
        WHERE site_id NOT IN ('null', 'UNKNOWN')
    )
    GROUP BY ALL
), places AS (
    SELECT * EXCLUDE (votes)
    FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY periode, site_id ORDER BY votes DESC, kabupaten, region_sales, area_sales) = 1
)
SELECT * FROM totals LEFT JOIN places USING (periode, site_id)
