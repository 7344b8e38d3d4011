WITH {{staged}}
SELECT s.crime_year,
       CAST(count(*) FILTER (WHERE c.index_code = 'I') AS BIGINT) AS index_crimes,
       CAST(count(*) FILTER (WHERE c.index_code = 'N') AS BIGINT) AS non_index_crimes,
       CAST(count(*) FILTER (WHERE c.iucr IS NULL) AS BIGINT) AS unknown_code
FROM staged s LEFT JOIN iucr_codes c ON s.iucr = c.iucr
GROUP BY s.crime_year
