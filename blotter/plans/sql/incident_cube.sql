WITH {{staged}},
cube AS (
    SELECT CAST(15 - grouping(crime_year, community_area, police_district, crime_type) AS INTEGER) AS level,
           crime_year, community_area, police_district, crime_type,
           CAST(count(*) AS BIGINT) AS total_crimes,
           CAST(count(*) FILTER (is_arrest) AS BIGINT) AS total_arrests,
           CAST(count(*) FILTER (is_domestic) AS BIGINT) AS total_domestic_cases
    FROM staged
    GROUP BY CUBE (crime_year, community_area, police_district, crime_type)
)
SELECT *, CAST((total_arrests * 20000 + total_crimes) // (2 * total_crimes) AS DOUBLE) / 100 AS total_arrests_pct
FROM cube
WHERE total_crimes > 0
