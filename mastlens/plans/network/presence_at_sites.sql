-- Every presence row once per site of its cell, or once with a null site.
-- uses: cell_site_pairs
SELECT p.msisdn, p.event_date, p.feed, p.lac || p.ci AS lacci, c.site_id
FROM presence p
LEFT JOIN cell_site_pairs c ON c.lacci = p.lac || p.ci AND c.yearmonth = strftime(p.event_date, '%Y%m')
