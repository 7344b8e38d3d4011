SELECT CAST(dayofweek(date) AS INTEGER) AS day_of_week, CAST(hour(date) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE arrest) AS BIGINT) AS total_arrests
FROM crime_info WHERE id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
