WITH {{staged}}
SELECT ward, crime_year, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests,
       CAST(count(*) FILTER (WHERE is_domestic) AS BIGINT) AS total_domestic_cases,
       CAST(count(DISTINCT crime_type) AS BIGINT) AS crime_types
FROM staged GROUP BY 1, 2
