SELECT trx_date, ngrs_flag, upstream_name,
       count(*) AS row_count, count(*) FILTER (event_date > trx_date) AS late_rows,
       sum(trx_rech)::BIGINT AS total_trx, sum(rech) AS total_amount, max(event_date) AS last_event_date
FROM recharges
GROUP BY ALL
