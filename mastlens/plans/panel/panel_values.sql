-- The panel's measures in long form, nulls included.
SELECT row_no, coalesce(app_lapse, 0) AS app_lapse, measure, value
FROM subscriber_panel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(arpu_|los$|m\d_)')))
