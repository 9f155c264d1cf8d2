-- uses: lapse_training_features
WITH long_form AS (UNPIVOT lapse_training_features ON COLUMNS(* EXCLUDE (row_no)) INTO NAME measure VALUE value)
SELECT a.measure AS column_a, b.measure AS column_b, count(*) AS pair_count,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM long_form a JOIN long_form b USING (row_no)
GROUP BY ALL
