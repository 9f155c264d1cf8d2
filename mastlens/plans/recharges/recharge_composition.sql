-- uses: banded_recharges, recharge_channel_labels, presence_at_sites
SELECT strftime(r.event_date, '%Y%m') AS yearmonth, strftime(trx_date, '%Y-%m') AS period, trx_date,
       report_group, report_type, channel_group, channel_category, channel_name, denom_interval,
       lacci, site_id, sum(trx_rech)::BIGINT AS total_trx, sum(rech) AS total_amount
FROM banded_recharges r
JOIN recharge_channel_labels l
  ON l.ngrs_flag IS NOT DISTINCT FROM r.ngrs_flag AND l.upstream_name IS NOT DISTINCT FROM r.upstream_name
LEFT JOIN presence_at_sites p ON p.msisdn = r.bnum_msisdn AND p.event_date = r.event_date
GROUP BY ALL
