-- Every outlet row once per site that covers it, in place of the site it is booked under.
-- uses: covered_positions
SELECT c.site_id, o.* EXCLUDE (site_id), rech_reguler + rech_package + rech_vf + rech_nsb AS revenue, in_core
FROM outlets o
JOIN covered_positions c ON px = longitude AND py = lattitude
WHERE longitude <> 0 AND lattitude <> 0 AND abs(lattitude) <= 85
