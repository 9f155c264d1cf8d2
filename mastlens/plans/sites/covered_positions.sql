-- The outlet and minimart positions in each site's wide coverage, by winding number.
-- uses: polygon_points
WITH positions AS (
    SELECT *, 6378137 * radians(px) AS east, 6378137 * asinh(tan(radians(py))) AS north
    FROM (SELECT longitude AS px, lattitude AS py FROM outlets
          UNION SELECT display_longitude, display_latitude FROM minimarts)
    WHERE abs(px) <= 180 AND abs(py) < 90
), centres AS (
    SELECT site_id, 6378137 * radians(longitude_fix) AS east, 6378137 * asinh(tan(radians(latitude_fix))) AS north
    FROM sites
), within_reach AS (
    SELECT site_id, px, py, sqrt((p.east - c.east) ** 2 + (p.north - c.north) ** 2) AS distance
    FROM centres c
    JOIN positions p ON p.east BETWEEN c.east - 5000 AND c.east + 5000
    WHERE distance <= 5000
), edges AS (
    SELECT site_id, piece_no, ring_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM polygon_points
    WINDOW ring AS (PARTITION BY site_id, piece_no, ring_no ORDER BY point_no)
), seen_from_position AS (
    SELECT *, (x1 - px) * (y2 - py) - (x2 - px) * (y1 - py) AS wedge,
              (x1 - px) * (x2 - px) + (y1 - py) * (y2 - py) AS dot
    FROM within_reach JOIN edges USING (site_id)
), rings AS (
    SELECT site_id, px, py, distance, piece_no, ring_no,
           bool_or(abs(wedge) <= 1e-13 * (abs(x2 - x1) + abs(y2 - y1)) AND dot <= 0) AS on_ring,
           abs(sum(atan2(wedge, dot))) > 3 AS enclosed
    FROM seen_from_position
    GROUP BY ALL
), pieces AS (
    SELECT site_id, px, py, distance, piece_no, bool_or(on_ring) OR bool_and(enclosed = (ring_no = 1)) AS inside
    FROM rings
    GROUP BY ALL
)
SELECT site_id, px, py, bool_or(inside) AS in_core
FROM pieces
GROUP BY site_id, px, py, distance
HAVING in_core OR distance <= 1000
