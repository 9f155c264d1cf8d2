-- uses: recharge_composition
SELECT yearmonth, site_id,
       sum(if(report_group = 'TRADITIONAL', total_amount, 0)) AS rech_traditional,
       sum(if(report_type = 'OUTLET', total_amount, 0)) AS rech_outlet,
       sum(if(channel_name = 'ALFAMART', total_amount, 0)) AS rech_alfamart,
       sum(if(channel_name = 'INDOMARET', total_amount, 0)) AS rech_indomaret,
       sum(total_amount) AS total_rech
FROM recharge_composition
WHERE site_id IS NOT NULL
GROUP BY ALL
