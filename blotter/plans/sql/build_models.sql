WITH {{staged}}
SELECT 'stage_incidents' AS model, 'view' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM staged
UNION ALL SELECT 'incident_facts', 'table', CAST(count(*) AS BIGINT) FROM staged
UNION ALL SELECT 'crimes_by_type', 'table', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crime_year, crime_type FROM staged)
UNION ALL SELECT 'crimes_by_location', 'table', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT police_district, community_area FROM staged)
UNION ALL SELECT 'crimes_by_location_type', 'table', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location_type FROM staged)
UNION ALL SELECT 'monthly_trend', 'table', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crime_year, month(crime_date) FROM staged WHERE crime_date IS NOT NULL)
UNION ALL SELECT 'top_districts', 'table', CAST(count(*) AS BIGINT) FROM (
    SELECT rank() OVER (PARTITION BY crime_year ORDER BY n DESC) AS r
    FROM (SELECT police_district, crime_year, count(*) AS n FROM staged GROUP BY 1, 2)) WHERE r <= 10
UNION ALL SELECT 'hotspots', 'table', CAST(count(*) AS BIGINT) FROM (
    SELECT rank() OVER (PARTITION BY crime_year ORDER BY n DESC) AS r
    FROM (SELECT community_area, crime_type, crime_year, count(*) AS n FROM staged WHERE community_area IS NOT NULL GROUP BY 1, 2, 3)) WHERE r <= 20
UNION ALL SELECT 'year_over_year', 'table', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crime_year FROM staged WHERE crime_year IS NOT NULL)
