-- One row for each time that a sale counts for its outlet.
-- uses: normalised_token_numbers
SELECT outlet_id, event_date, sale_kind, coalesce(if(sale_kind = 'regular', denom, price), 0) AS amount
FROM outlet_sales
WHERE outlet_id IS NOT NULL AND sale_kind IN ('regular', 'starter', 'package')
UNION ALL
SELECT outlet_id, event_date, sale_kind, coalesce(denom, 0)
FROM outlet_sales
JOIN normalised_token_numbers t ON t.tokenized_msisdn = no_rs
WHERE outlet_id IS NOT NULL AND sale_kind = 'voucher'
  AND NOT EXISTS (SELECT 1 FROM control_lists WHERE list_name = 'dealer_msisdn' AND list_value = t.msisdn)
