-- uses: presence_at_sites
SELECT event_date, site_id, lacci, b.msisdn, content_id, package_group, package_subgroup, category,
       sum(trx)::BIGINT AS trx, sum(revenue) AS rev
FROM package_purchases b
JOIN presence_at_sites p ON p.msisdn = b.msisdn AND p.event_date = b.trx_date
WHERE b.msisdn IN (SELECT list_value FROM control_lists WHERE list_name = 'pilot_msisdn')
  AND site_id IN (SELECT list_value FROM control_lists WHERE list_name = 'pilot_site')
GROUP BY ALL
