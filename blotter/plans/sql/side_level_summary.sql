WITH {{staged}}
SELECT c.side, s.crime_year,
       CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE s.is_arrest) AS BIGINT) AS total_arrests
FROM staged s LEFT JOIN community_areas c ON s.community_area = c.area_number
GROUP BY c.side, s.crime_year
