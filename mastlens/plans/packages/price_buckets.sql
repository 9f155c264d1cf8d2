-- The least and the greatest whole price of each named bucket.
SELECT if(low = 1000, low, low + 1) AS least_price, high AS greatest_price, 'deno_' || low || '_' || high AS bucket
FROM (
    SELECT high, lag(high) OVER (ORDER BY high) AS low
    FROM unnest([1000, 2500, 5000, 7500, 10000, 12500, 15000, 20000, 25000, 30000, 35000,
                 40000, 45000, 50000, 75000, 100000, 125000, 150000, 175000, 200000, 300000]) AS edges (high)
)
WHERE low IS NOT NULL
