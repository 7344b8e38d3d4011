WITH {{staged}},
g AS (
    SELECT crime_year, count(*) AS n, count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS m
    FROM staged GROUP BY crime_year
)
SELECT crime_year, CAST(n AS BIGINT) AS total_crimes, CAST(m AS BIGINT) AS missing_location,
       CAST(sign(m) * ((abs(m) * 20000 + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS missing_pct
FROM g
