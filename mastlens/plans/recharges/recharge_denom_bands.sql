-- uses: banded_recharges
SELECT strftime(trx_date, '%Y-%m') AS period, denom_interval,
       count(*) AS row_count, sum(trx_rech)::BIGINT AS total_trx, sum(rech) AS total_amount
FROM banded_recharges
GROUP BY ALL
