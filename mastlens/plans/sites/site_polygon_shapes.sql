-- uses: polygon_points
SELECT site_id,
       CASE WHEN point_count > 0 THEN 'ok'
            WHEN regexp_full_match(upper(geometry_wkt), '\s*(MULTI)?POLYGON\s+EMPTY\s*') THEN 'empty'
            WHEN regexp_matches(geometry_wkt, '\S') THEN 'malformed'
            ELSE 'missing' END AS status,
       shapes.* EXCLUDE (site_id)
FROM sites
LEFT JOIN (
    SELECT site_id, max(piece_no)::INTEGER AS polygon_count,
           (count(*) FILTER (ring_no > 1 AND point_no = 1))::INTEGER AS hole_count,
           count(*)::INTEGER AS point_count,
           min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat
    FROM polygon_points
    GROUP BY site_id
) shapes USING (site_id)
