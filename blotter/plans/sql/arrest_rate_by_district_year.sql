WITH {{staged}},
g AS (
    SELECT police_district, crime_year, count(*) AS n, count(*) FILTER (WHERE is_arrest) AS a
    FROM staged GROUP BY 1, 2
)
SELECT police_district, crime_year, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       CAST(sign(a) * ((abs(a) * 20000 + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS arrests_rate_pct
FROM g
