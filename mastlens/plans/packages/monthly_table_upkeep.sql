SELECT 'purchases_' || strftime(trx_date, '%Y%m') AS table_name,
       count(*) AS row_count, min(trx_date) AS first_day, max(trx_date) AS last_day
FROM package_purchases
WHERE trx_date > (SELECT last_day(min(trx_date)) FROM package_purchases)
GROUP BY ALL
