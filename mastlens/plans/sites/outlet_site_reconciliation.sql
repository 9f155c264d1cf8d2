-- uses: outlet_projected_points, outlet_coverage_pairs
WITH covering AS (
    SELECT DISTINCT site_id, longitude, lattitude, true AS covers FROM outlet_coverage_pairs WHERE in_core
), centres AS (
    SELECT site_id, 6378137 * radians(longitude_fix) AS x, 6378137 * ln(tan(pi() / 4 + radians(latitude_fix) / 2)) AS y
    FROM sites WHERE longitude_fix IS NOT NULL AND abs(latitude_fix) <= 85
), pairs AS MATERIALIZED (
    SELECT site_id, longitude, lattitude, covers IS NOT NULL AS covers, sqrt((x_m - x) ** 2 + (y_m - y) ** 2) AS apart,
           count(covers) OVER (PARTITION BY longitude, lattitude) AS covering_sites
    FROM (SELECT DISTINCT longitude, lattitude, x_m, y_m FROM outlet_projected_points)
    JOIN centres ON true
    LEFT JOIN covering USING (site_id, longitude, lattitude)
), tied AS (
    SELECT * FROM pairs WHERE covers OR covering_sites = 0
    QUALIFY apart <= min(apart) OVER (PARTITION BY longitude, lattitude) + 0.001
), proposals AS (
    SELECT longitude, lattitude, covering_sites, min(site_id) AS site_id, arg_min(apart, site_id) AS apart
    FROM tied GROUP BY ALL
)
SELECT outlet_id, outlets.site_id AS booked_site_id, outlets.longitude, outlets.lattitude,
       coalesce(proposals.covering_sites, 0) AS covering_sites,
       CASE WHEN placed.longitude IS NULL THEN 'no_location'
            WHEN booked.covers THEN 'confirmed'
            WHEN proposals.covering_sites > 0 THEN 'elsewhere'
            ELSE 'uncovered' END AS status,
       coalesce(booked.site_id, proposals.site_id) AS proposed_site_id,
       coalesce(booked.apart, proposals.apart) AS distance_m
FROM outlets
LEFT JOIN (SELECT * FROM pairs WHERE covers) booked USING (site_id, longitude, lattitude)
LEFT JOIN proposals USING (longitude, lattitude)
LEFT JOIN (SELECT DISTINCT longitude, lattitude FROM outlet_projected_points) placed USING (longitude, lattitude)
