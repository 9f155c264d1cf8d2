-- uses: site_product_features
SELECT *, (row_number() OVER (
    PARTITION BY yearmonth, site_id ORDER BY site_prod_trx DESC NULLS LAST, content_id, category, price
))::INTEGER AS rn
FROM site_product_features
