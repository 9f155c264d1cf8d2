-- uses: site_marts
SELECT * EXCLUDE (wide) FROM site_marts WHERE wide
