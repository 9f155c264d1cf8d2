-- uses: pilot_sites, site_product_features, site_similarities
WITH controls AS (
    SELECT site_id, similar_site AS control_site, similarity_score
    FROM site_similarities
    WHERE similar_site NOT IN (SELECT site_id FROM pilot_sites)
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY round(similarity_score, 9) DESC, similar_site) = 1
), totals AS MATERIALIZED (
    SELECT site_id,
           coalesce(sum(site_prod_trx) FILTER (yearmonth = '202112'), 0)::BIGINT AS earlier,
           coalesce(sum(site_prod_trx) FILTER (yearmonth = '202201'), 0)::BIGINT AS later
    FROM site_product_features GROUP BY ALL
)
SELECT pilot_sites.site_id, control_site, similarity_score,
       coalesce(own.earlier, 0) AS trx_before, coalesce(own.later, 0) AS trx_after,
       other.earlier AS control_trx_before, other.later AS control_trx_after,
       own.later / nullif(own.earlier, 0) - other.later / nullif(other.earlier, 0) AS uplift
FROM pilot_sites
LEFT JOIN controls ON controls.site_id = pilot_sites.site_id
LEFT JOIN totals own ON own.site_id = pilot_sites.site_id
LEFT JOIN totals other ON other.site_id = control_site
