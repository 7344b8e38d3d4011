WITH {{staged}},
g AS (
    SELECT crime_year, police_district, count(*) AS n, count(*) FILTER (WHERE is_arrest) AS a
    FROM staged WHERE crime_year IS NOT NULL AND police_district IS NOT NULL GROUP BY 1, 2
)
SELECT crime_year, police_district, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       CAST(sign(a) * ((abs(a) * 20000 + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS arrests_rate_pct,
       percent_rank() OVER (PARTITION BY crime_year ORDER BY a / n) AS percent_rank
FROM g
