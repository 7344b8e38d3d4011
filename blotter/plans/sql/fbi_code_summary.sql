WITH {{staged}}
SELECT fbi_code, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests,
       CAST(count(DISTINCT crime_type) AS BIGINT) AS crime_types,
       min(crime_year) AS first_year, max(crime_year) AS last_year
FROM staged GROUP BY fbi_code
