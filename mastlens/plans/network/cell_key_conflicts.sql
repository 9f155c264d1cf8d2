WITH shared AS (
    SELECT strftime(event_date, '%Y%m') AS yearmonth, lac || ci AS cell,
           count(DISTINCT site_id) AS site_count, list_sort(list(DISTINCT site_id)) AS site_ids,
           count(DISTINCT (lac, ci)) AS code_pairs
    FROM cell_sites
    WHERE lac IS NOT NULL AND ci IS NOT NULL
      AND lacci NOT IN ('null', 'UNKNOWN') AND site_id NOT IN ('null', 'UNKNOWN')
    GROUP BY ALL
    HAVING site_count > 1
)
SELECT yearmonth, cell AS lacci, site_count, site_ids, code_pairs, count(p.event_date) AS presence_rows
FROM shared
LEFT JOIN presence p ON p.lac || p.ci = cell AND strftime(p.event_date, '%Y%m') = yearmonth
GROUP BY ALL
