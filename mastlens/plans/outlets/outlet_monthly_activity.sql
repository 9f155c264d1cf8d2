-- uses: counted_sales
SELECT strftime(event_date, '%Y%m') AS periode, outlet_id,
       count(*) FILTER (sale_kind = 'regular') AS trx_regular,
       count(*) FILTER (sale_kind = 'starter') AS trx_starter,
       count(*) FILTER (sale_kind = 'package') AS trx_package,
       count(*) FILTER (sale_kind = 'voucher') AS trx_voucher,
       count(*) AS total_trx,
       sum(if(sale_kind = 'regular', amount, 0)) AS rev_regular,
       sum(if(sale_kind = 'starter', amount, 0)) AS rev_starter,
       sum(if(sale_kind = 'package', amount, 0)) AS rev_package,
       sum(if(sale_kind = 'voucher', amount, 0)) AS rev_voucher,
       sum(amount) AS total_rev,
       count(*) >= 2 AS active
FROM counted_sales
GROUP BY ALL
