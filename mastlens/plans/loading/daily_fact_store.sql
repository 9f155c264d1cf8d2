WITH facts (table_name, fact_date, id) AS (
    SELECT 'presence', event_date, msisdn FROM presence
    UNION ALL SELECT 'recharges', event_date, bnum_msisdn FROM recharges
    UNION ALL SELECT 'outlet_sales', event_date, outlet_id FROM outlet_sales
    UNION ALL SELECT 'package_purchases', trx_date, msisdn FROM package_purchases
)
SELECT table_name, fact_date, count(*) AS row_count, count(DISTINCT id) AS id_count FROM facts GROUP BY ALL
