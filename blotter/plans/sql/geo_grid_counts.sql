WITH {{staged}}
SELECT crime_year, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_lat,
       CAST(floor(longitude / 0.01) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests
FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
