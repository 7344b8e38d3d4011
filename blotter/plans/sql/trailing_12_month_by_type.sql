WITH {{staged}},
dated AS (SELECT crime_type, CAST(date_trunc('month', crime_date) AS DATE) AS month FROM staged WHERE crime_date IS NOT NULL),
counts AS (SELECT crime_type, month, count(*) AS n FROM dated GROUP BY 1, 2),
firsts AS (SELECT crime_type, min(month) AS first FROM dated GROUP BY 1),
grid AS (
    SELECT f.crime_type, CAST(m AS DATE) AS month
    FROM firsts f, generate_series(CAST(f.first AS TIMESTAMP), (SELECT CAST(max(month) AS TIMESTAMP) FROM dated), INTERVAL 1 MONTH) t(m)
),
filled AS (
    SELECT g.crime_type, g.month, CAST(coalesce(c.n, 0) AS BIGINT) AS total_crimes
    FROM grid g LEFT JOIN counts c ON c.crime_type IS NOT DISTINCT FROM g.crime_type AND c.month = g.month
)
SELECT crime_type, month, total_crimes,
       CAST(sum(total_crimes) OVER (PARTITION BY crime_type ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12m
FROM filled
