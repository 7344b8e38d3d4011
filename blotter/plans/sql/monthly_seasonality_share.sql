WITH {{staged}},
m AS (SELECT CAST(month(crime_date) AS INTEGER) AS crime_month, count(*) AS n FROM staged WHERE crime_date IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM m)
SELECT crime_month, CAST(n AS BIGINT) AS total_crimes,
       CAST(sign(n) * ((abs(n) * 20000 + total) // (2 * nullif(total, 0))) AS DOUBLE) / 100 AS share_pct
FROM m, t
