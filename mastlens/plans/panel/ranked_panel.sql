-- Every panel row beside the first row number and the size of its group of duplicates.
SELECT *, min(row_no) OVER copies AS first_row_no, count(*) OVER copies AS group_size
FROM subscriber_panel
WINDOW copies AS (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no, subscriber_id))))
