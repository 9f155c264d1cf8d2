SELECT outlet_id, longitude, lattitude,
       6378137 * radians(longitude) AS x_m, 6378137 * asinh(tan(radians(lattitude))) AS y_m
FROM outlets
WHERE longitude <> 0 AND lattitude <> 0 AND abs(longitude) <= 180 AND abs(lattitude) <= 85
