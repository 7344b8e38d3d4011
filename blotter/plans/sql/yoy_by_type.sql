WITH {{staged}},
y AS (SELECT crime_type, crime_year, count(*) AS n FROM staged WHERE crime_year IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lag(n) OVER (PARTITION BY crime_type ORDER BY crime_year) AS p FROM y)
SELECT crime_type, crime_year, CAST(n AS BIGINT) AS total_crimes, CAST(p AS BIGINT) AS prev_year_crimes,
       CAST(n - p AS BIGINT) AS yoy_change,
       CAST(sign(n - p) * ((abs(n - p) * 20000 + p) // (2 * nullif(p, 0))) AS DOUBLE) / 100 AS yoy_change_pct
FROM c
