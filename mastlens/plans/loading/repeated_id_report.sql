WITH keyed AS (
    SELECT 'subscriber_panel' AS table_name, subscriber_id::VARCHAR AS id_value, copies
    FROM (SELECT * EXCLUDE (row_no), count(*) AS copies FROM subscriber_panel GROUP BY ALL)
    UNION ALL
    SELECT 'outlets', outlet_id, copies FROM (SELECT *, count(*) AS copies FROM outlets GROUP BY ALL)
)
SELECT table_name, id_value, sum(copies)::BIGINT AS row_count, row_count - 1 AS later_rows,
       count(*) AS variants, variants > 1 AS conflicting
FROM keyed
WHERE id_value IS NOT NULL
GROUP BY table_name, id_value
HAVING row_count > 1
