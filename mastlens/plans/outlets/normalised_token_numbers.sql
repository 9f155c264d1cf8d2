SELECT DISTINCT tokenized_msisdn, msisdn,
       CASE msisdn[1] WHEN '0' THEN '62' || msisdn[2:] WHEN '8' THEN '62' || msisdn ELSE msisdn END AS new_msisdn
FROM token_map
WHERE event_date = (SELECT max(event_date) FROM token_map)
