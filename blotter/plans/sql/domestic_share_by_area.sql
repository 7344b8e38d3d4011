WITH {{staged}},
g AS (SELECT community_area, count(*) AS n, count(*) FILTER (WHERE is_domestic) AS d FROM staged GROUP BY 1)
SELECT community_area, CAST(n AS BIGINT) AS total_crimes, CAST(d AS BIGINT) AS total_domestic_cases,
       CAST(sign(d) * ((abs(d) * 20000 + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS domestic_pct
FROM g
