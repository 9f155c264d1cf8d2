-- uses: normalised_token_numbers
WITH dealers AS (
    SELECT list_value AS msisdn,
           CASE msisdn[1] WHEN '0' THEN '62' || msisdn[2:] WHEN '8' THEN '62' || msisdn ELSE msisdn END
               AS new_msisdn
    FROM control_lists
    WHERE list_name = 'dealer_msisdn'
), vouchers AS (
    SELECT *, CASE
        WHEN no_rs IN (SELECT tokenized_msisdn FROM normalised_token_numbers JOIN dealers USING (msisdn))
            THEN 'dealer'
        WHEN no_rs IN (SELECT tokenized_msisdn FROM normalised_token_numbers JOIN dealers USING (new_msisdn))
            THEN 'dealer_other_spelling'
        WHEN no_rs IN (SELECT tokenized_msisdn FROM normalised_token_numbers) THEN 'reseller'
        ELSE 'unresolved' END AS status
    FROM outlet_sales
    WHERE sale_kind = 'voucher'
)
SELECT strftime(event_date, '%Y%m') AS periode, status, count(*) AS sale_count, sum(coalesce(denom, 0)) AS amount
FROM vouchers
GROUP BY ALL
