SELECT 'id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT id FROM crime_info WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'case_number' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT case_number FROM crime_info WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'date' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT date FROM crime_info WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'block' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT block FROM crime_info WHERE block IS NOT NULL GROUP BY block HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'iucr' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT iucr FROM crime_info WHERE iucr IS NOT NULL GROUP BY iucr HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'primary_type' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT primary_type FROM crime_info WHERE primary_type IS NOT NULL GROUP BY primary_type HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'description' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT description FROM crime_info WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'location_description' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT location_description FROM crime_info WHERE location_description IS NOT NULL GROUP BY location_description HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'arrest' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT arrest FROM crime_info WHERE arrest IS NOT NULL GROUP BY arrest HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'domestic' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT domestic FROM crime_info WHERE domestic IS NOT NULL GROUP BY domestic HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'beat' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT beat FROM crime_info WHERE beat IS NOT NULL GROUP BY beat HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'district' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT district FROM crime_info WHERE district IS NOT NULL GROUP BY district HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'ward' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ward FROM crime_info WHERE ward IS NOT NULL GROUP BY ward HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'community_area' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT community_area FROM crime_info WHERE community_area IS NOT NULL GROUP BY community_area HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fbi_code' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT fbi_code FROM crime_info WHERE fbi_code IS NOT NULL GROUP BY fbi_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'x_coordinate' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT x_coordinate FROM crime_info WHERE x_coordinate IS NOT NULL GROUP BY x_coordinate HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'y_coordinate' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT y_coordinate FROM crime_info WHERE y_coordinate IS NOT NULL GROUP BY y_coordinate HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'year' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT year FROM crime_info WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'updated_on' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT updated_on FROM crime_info WHERE updated_on IS NOT NULL GROUP BY updated_on HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'latitude' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT latitude FROM crime_info WHERE latitude IS NOT NULL GROUP BY latitude HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'longitude' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT longitude FROM crime_info WHERE longitude IS NOT NULL GROUP BY longitude HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'computed_region_awaf_s7ux' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT computed_region_awaf_s7ux FROM crime_info WHERE computed_region_awaf_s7ux IS NOT NULL GROUP BY computed_region_awaf_s7ux HAVING count(*) > 1)) AS failures
