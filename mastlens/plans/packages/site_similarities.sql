-- uses: site_purchase_vectors
WITH vectors AS MATERIALIZED (
    SELECT site_id, kind, feature, amount::DOUBLE AS amount FROM site_purchase_vectors
), lengths AS (
    SELECT site_id, sqrt(sum(amount * amount)) AS length FROM vectors GROUP BY ALL
), products AS (
    -- Every site has a row for both totals, so this finds all pairs.
    SELECT one.site_id, other.site_id AS similar_site, sum(one.amount * other.amount) AS product
    FROM vectors one JOIN vectors other USING (kind, feature)
    WHERE one.site_id <> other.site_id
    GROUP BY ALL
)
SELECT products.site_id, similar_site, if(product = 0, 0, product / (one.length * other.length)) AS similarity_score
FROM products
JOIN lengths one ON one.site_id = products.site_id
JOIN lengths other ON other.site_id = similar_site
