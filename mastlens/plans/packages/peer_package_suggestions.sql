-- uses: site_product_features, similar_sites_top5
WITH sold AS MATERIALIZED (
    SELECT site_id, content_id, sum(site_prod_trx) AS trx
    FROM site_product_features
    WHERE yearmonth = '202112' AND content_id IS NOT NULL
    GROUP BY ALL HAVING trx > 0
), candidates AS (
    SELECT peers.site_id, content_id, count(*) AS peer_count, sum(trx)::BIGINT AS peer_trx
    FROM similar_sites_top5 peers JOIN sold ON sold.site_id = similar_site
    WHERE similarity_score > 0
    GROUP BY ALL
)
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY peer_count DESC, peer_trx DESC, content_id))::INTEGER AS rn,
       content_id, peer_count, peer_trx
FROM candidates ANTI JOIN sold USING (site_id, content_id)
QUALIFY rn <= 20
