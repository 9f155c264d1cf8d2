-- uses: presence_at_sites
SELECT strftime(r.event_date, '%Y%m') AS yearmonth,
       CASE WHEN weight IS NULL THEN 'no_presence' WHEN weight = 0 THEN 'no_site'
            WHEN weight = 1 THEN 'once' ELSE 'several' END AS status,
       count(*) AS row_count, sum(coalesce(rech, 0)) AS source_amount,
       sum(coalesce(rech * weight, 0)) AS attributed_amount
FROM recharges r
LEFT JOIN (SELECT msisdn, event_date, count(site_id) AS weight FROM presence_at_sites GROUP BY ALL) p
  ON p.msisdn = r.bnum_msisdn AND p.event_date = r.event_date
GROUP BY ALL
