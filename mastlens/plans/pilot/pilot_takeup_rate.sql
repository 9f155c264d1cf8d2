-- uses: presence_at_sites
SELECT strftime(event_date, '%Y%m') AS yearmonth, site_id,
       count(DISTINCT p.msisdn) AS subscribers_seen, count(DISTINCT b.msisdn) AS buyers,
       count(DISTINCT b.msisdn) / count(DISTINCT p.msisdn) AS takeup_rate
FROM presence_at_sites p
LEFT JOIN (SELECT * FROM package_purchases WHERE trx > 0) b ON b.msisdn = p.msisdn AND b.trx_date = p.event_date
WHERE p.msisdn IN (SELECT list_value FROM control_lists WHERE list_name = 'pilot_msisdn')
  AND site_id IN (SELECT list_value FROM control_lists WHERE list_name = 'pilot_site')
GROUP BY ALL
