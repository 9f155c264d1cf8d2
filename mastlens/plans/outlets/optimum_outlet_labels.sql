-- uses: site_outlet_dataset, optimum_outlet_per_city
WITH rated AS (
    SELECT *, if(active_outlet_num = 0, 0, rev_active_traditional_channel / active_outlet_num) AS avg_rev,
           avg(rev_active_traditional_channel) OVER (PARTITION BY periode, kabupaten, archetype) AS peer_mean
    FROM site_outlet_dataset
    WHERE archetype <> '0' AND kabupaten IS NOT NULL
), compared AS (
    SELECT rated.*, coalesce(o.optimum_outlet, 0) AS optimum_outlet,
           if(o.optimum_outlet > active_outlet_num, 'Non Optimum Outlet', 'Optimum Outlet') AS category
    FROM rated LEFT JOIN optimum_outlet_per_city o USING (periode, kabupaten, archetype)
)
SELECT * EXCLUDE (peer_mean, category),
       optimum_outlet - active_outlet_num AS delta_to_optimum_outlet,
       peer_mean AS avg_rev_city_arch,
       category || if(rev_active_traditional_channel > peer_mean, ' Rev Above Avg', ' Rev Below Avg')
           AS outlet_sub_category,
       category AS outlet_category
FROM compared
