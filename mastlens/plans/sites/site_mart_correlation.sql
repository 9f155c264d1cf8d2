-- uses: site_mart_values
SELECT a.measure AS column_a, b.measure AS column_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM site_mart_values a JOIN site_mart_values b USING (site_id)
GROUP BY ALL
