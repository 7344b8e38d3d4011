WITH {{staged}}
SELECT beat, crime_year, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests,
       CAST(count(DISTINCT incident_occured_block) AS BIGINT) AS blocks
FROM staged GROUP BY 1, 2
