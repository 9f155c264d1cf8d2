-- Both marts in one table: each site over its core coverage, and over its wide one.
-- uses: covered_outlets, site_minimart_counts, site_recharge_composition
WITH outlet_totals AS (
    SELECT site_id, wide,
           count(*) FILTER (pjp IN ('PJP', 'NON PJP')) AS total_outlet,
           count(*) FILTER (pjp = 'PJP') AS out_pjp,
           if(count(pjp) = 0, 0, count(*) FILTER (revenue > 0)) AS out_active,
           sum(revenue) FILTER (pjp IN ('PJP', 'NON PJP')) AS total_rev_out,
           sum(revenue) FILTER (pjp = 'PJP') AS rev_out_pjp
    FROM (SELECT *, unnest([false, true]) AS wide FROM covered_outlets)
    WHERE wide OR in_core
    GROUP BY ALL
), joined AS (
    SELECT wide, site_id, regional, kabupaten, archetype,
           pop, cb_penetration, market_share, revenue_total, demand_forecast, site_index,
           total_rech, rech_traditional, rech_outlet, rech_alfamart, rech_indomaret,
           total_outlet, out_pjp, out_active, total_rev_out, rev_out_pjp, count_alfa, count_idm
    FROM (SELECT *, unnest([false, true]) AS wide FROM sites)
    JOIN site_minimart_counts USING (site_id)
    LEFT JOIN outlet_totals USING (site_id, wide)
    LEFT JOIN (FROM site_recharge_composition WHERE yearmonth = '202201') USING (site_id)
)
SELECT wide, site_id, regional, kabupaten, archetype,
       coalesce(COLUMNS(* EXCLUDE (wide, site_id, regional, kabupaten, archetype)), 0)
FROM joined
