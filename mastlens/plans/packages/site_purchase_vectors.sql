-- uses: site_product_features, price_buckets
WITH december AS (
    SELECT site_id, content_id, category, coalesce(bucket, 'deno_abv_300000') AS bucket,
           coalesce(site_prod_trx, 0) AS trx
    FROM site_product_features
    LEFT JOIN price_buckets ON price BETWEEN least_price AND greatest_price
    WHERE yearmonth = '202112'
), amounts (site_id, kind, feature, amount) AS (
    SELECT site_id, 'total', 'package_purchased', count(DISTINCT content_id) FROM december GROUP BY ALL
    UNION ALL
    SELECT site_id, 'total', 'tot_trx', sum(trx) FROM december GROUP BY ALL
    UNION ALL
    SELECT site_id, 'category', replace(category, ' ', ''), sum(trx)
    FROM december WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT site_id, 'price', bucket, sum(trx) FROM december WHERE category IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (amount::BIGINT AS amount) FROM amounts WHERE kind = 'total' OR amount <> 0
