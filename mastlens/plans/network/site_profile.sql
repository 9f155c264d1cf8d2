SELECT *
FROM (
    SELECT strftime(event_date, '%Y%m') AS yearmonth, site_id, kabupaten, region_sales, area_sales,
           count(*) AS row_count
    FROM cell_sites
    WHERE site_id NOT IN ('null', 'UNKNOWN')
    GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY yearmonth, site_id ORDER BY row_count DESC, kabupaten, region_sales, area_sales) = 1
