-- Every top-up with its denomination band, found by counting the standard face values reached and passed.
SELECT * EXCLUDE (standard),
       if(denom IS NULL, NULL,
          ['01. <5k', '02. 5k', '03. 6-9k', '04. 10k', '05. 11-19k', '06. 20k', '07. 21-24k', '08. 25k',
           '09. 26-49k', '10. 50k', '11. 51-99k', '12. 100k', '13. >100k']
          [1 + len([v FOR v IN standard IF v <= denom]) + len([v FOR v IN standard IF v < denom])]
       ) AS denom_interval
FROM (SELECT *, [5000, 10000, 20000, 25000, 50000, 100000] AS standard FROM recharges)
