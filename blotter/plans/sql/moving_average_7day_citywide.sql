WITH {{staged}},
counts AS (SELECT crime_date AS day, count(*) AS n FROM staged WHERE crime_date IS NOT NULL GROUP BY 1),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series((SELECT CAST(min(day) AS TIMESTAMP) FROM counts), (SELECT CAST(max(day) AS TIMESTAMP) FROM counts), INTERVAL 1 DAY) t(d)
),
filled AS (SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents FROM days LEFT JOIN counts c USING (day))
SELECT day, incidents, avg(incidents) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
