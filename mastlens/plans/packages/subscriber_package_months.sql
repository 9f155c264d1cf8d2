SELECT *, if(trx = 0, 0, trx - 1) AS reorder_trx
FROM (
    SELECT strftime(trx_date, '%Y%m') AS yearmonth, lac || ci AS lacci, b.msisdn, los_segment, content_id,
           string_split(package_group, '. ')[2] || ' _ ' || string_split(package_subgroup, '. ')[2] AS category,
           harga AS price, sum(trx)::BIGINT AS trx
    FROM package_purchases b
    LEFT JOIN presence p ON p.msisdn = b.msisdn AND p.event_date = b.trx_date
    WHERE los_segment NOT IN ('01. 0-1mo', '02. 1-3mo') AND package_group <> '02. Acquisition'
    GROUP BY ALL
)
