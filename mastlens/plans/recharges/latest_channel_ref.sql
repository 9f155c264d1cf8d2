SELECT * EXCLUDE (event_date),
       CASE source_type WHEN 'URP' THEN 'U' WHEN 'NGRS' THEN 'NU' ELSE source_type END AS source_type_c,
       event_date
FROM channel_ref
QUALIFY row_number() OVER (
    PARTITION BY channel_id
    ORDER BY event_date DESC, channel_group, channel_category, channel_name, merchant,
             report_type, report_group, source_type) = 1
