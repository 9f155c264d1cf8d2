-- The panel with missing numbers as 0.
SELECT row_no, subscriber_id, coalesce(COLUMNS(* EXCLUDE (row_no, subscriber_id, city, region, area)), 0),
       city, region, area
FROM subscriber_panel
