-- uses: panel_values
SELECT column_a, column_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT a.measure AS column_a, b.measure AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM panel_values a JOIN panel_values b USING (row_no)
)
GROUP BY ALL
