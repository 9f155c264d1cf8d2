-- uses: optimum_outlet_labels
SELECT periode, area_sales, region_sales, outlet_sub_category,
       count(*) AS site_count, sum(active_outlet_num)::BIGINT AS active_outlets,
       sum(greatest(delta_to_optimum_outlet, 0))::BIGINT AS missing_outlets,
       sum(rev_active_traditional_channel) AS revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY periode, area_sales, region_sales) AS percent_of_sites
FROM (
    FROM optimum_outlet_labels QUALIFY optimum_outlet = min(optimum_outlet) OVER (PARTITION BY periode, site_id)
)
GROUP BY periode, area_sales, region_sales, outlet_sub_category
