-- uses: presence_at_sites
SELECT DISTINCT strftime(event_date, '%Y%m') AS yearmonth, msisdn, site_id
FROM presence_at_sites
WHERE msisdn IN (SELECT list_value FROM control_lists WHERE list_name = 'pilot_msisdn')
