-- uses: price_buckets
SELECT strftime(trx_date, '%Y%m') AS yearmonth, coalesce(bucket, 'deno_abv_300000') AS price_bucket,
       count(*) AS row_count, count(DISTINCT msisdn) AS buyers, sum(trx)::BIGINT AS trx, sum(revenue) AS revenue
FROM package_purchases
LEFT JOIN price_buckets ON harga BETWEEN least_price AND greatest_price
GROUP BY ALL
