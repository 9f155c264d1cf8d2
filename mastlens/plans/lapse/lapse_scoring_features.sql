-- uses: row_features
SELECT * EXCLUDE (city), avg((app_lapse = 1)::INTEGER) OVER (PARTITION BY coalesce(city, '0')) AS city_lapse_rate
FROM row_features
