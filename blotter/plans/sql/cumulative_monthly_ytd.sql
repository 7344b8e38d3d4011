WITH {{staged}},
m AS (
    SELECT crime_year, CAST(month(crime_date) AS INTEGER) AS crime_month,
           CAST(count(*) AS BIGINT) AS total_crimes,
           CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests
    FROM staged WHERE crime_date IS NOT NULL AND crime_year IS NOT NULL GROUP BY 1, 2
)
SELECT crime_year, crime_month, total_crimes, total_arrests,
       CAST(sum(total_crimes) OVER (PARTITION BY crime_year ORDER BY crime_month) AS BIGINT) AS ytd_crimes,
       CAST(sum(total_arrests) OVER (PARTITION BY crime_year ORDER BY crime_month) AS BIGINT) AS ytd_arrests
FROM m
