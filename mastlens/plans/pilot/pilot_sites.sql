SELECT DISTINCT list_value AS site_id FROM control_lists WHERE list_name = 'pilot_site' AND list_value IS NOT NULL
