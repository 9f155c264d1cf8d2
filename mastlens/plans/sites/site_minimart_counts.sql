-- uses: covered_positions
SELECT site_id,
       count(placeid) FILTER (chain_name = 'Indomaret') AS count_idm,
       count(placeid) FILTER (chain_name = 'ALFAMART') AS count_alfa
FROM sites
LEFT JOIN covered_positions USING (site_id)
LEFT JOIN minimarts ON px = display_longitude AND py = display_latitude
GROUP BY site_id
