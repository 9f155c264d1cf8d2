SELECT DISTINCT strftime(event_date, '%Y%m') AS yearmonth, lac || ci AS lacci, site_id
FROM cell_sites c
WHERE lac IS NOT NULL AND ci IS NOT NULL
  AND c.lacci NOT IN ('null', 'UNKNOWN') AND site_id NOT IN ('null', 'UNKNOWN')
