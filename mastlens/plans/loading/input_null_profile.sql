WITH counts AS (
    UNPIVOT (SELECT 'sites' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sites
             UNION ALL BY NAME
             SELECT 'outlets' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM outlets
             UNION ALL BY NAME
             SELECT 'minimarts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM minimarts
             UNION ALL BY NAME
             SELECT 'subscriber_panel' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM subscriber_panel)
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name, ordinal_position AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       row_count, row_count - filled_count AS null_count, filled_count
FROM counts JOIN information_schema.columns USING (table_name, column_name)
