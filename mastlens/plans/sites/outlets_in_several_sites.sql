-- uses: covered_outlets
SELECT outlet_id, count(DISTINCT site_id) AS site_count, list_sort(list(DISTINCT site_id)) AS site_ids
FROM covered_outlets
WHERE in_core
GROUP BY outlet_id
HAVING site_count > 1
