-- uses: pilot_sites, site_purchase_vectors
SELECT chosen.site_id, sites.site_id IS NOT NULL AS in_master,
       regional, kabupaten, archetype, longitude_fix, latitude_fix, kind, feature, amount
FROM pilot_sites chosen
LEFT JOIN sites ON sites.site_id = chosen.site_id
LEFT JOIN site_purchase_vectors vectors ON vectors.site_id = chosen.site_id
