SELECT 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'case_number' AS column_name, CAST(count(*) FILTER (WHERE case_number IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'block' AS column_name, CAST(count(*) FILTER (WHERE block IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'iucr' AS column_name, CAST(count(*) FILTER (WHERE iucr IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'primary_type' AS column_name, CAST(count(*) FILTER (WHERE primary_type IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'description' AS column_name, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'location_description' AS column_name, CAST(count(*) FILTER (WHERE location_description IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'arrest' AS column_name, CAST(count(*) FILTER (WHERE arrest IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'domestic' AS column_name, CAST(count(*) FILTER (WHERE domestic IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'beat' AS column_name, CAST(count(*) FILTER (WHERE beat IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'district' AS column_name, CAST(count(*) FILTER (WHERE district IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'ward' AS column_name, CAST(count(*) FILTER (WHERE ward IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'community_area' AS column_name, CAST(count(*) FILTER (WHERE community_area IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'fbi_code' AS column_name, CAST(count(*) FILTER (WHERE fbi_code IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'x_coordinate' AS column_name, CAST(count(*) FILTER (WHERE x_coordinate IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'y_coordinate' AS column_name, CAST(count(*) FILTER (WHERE y_coordinate IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'updated_on' AS column_name, CAST(count(*) FILTER (WHERE updated_on IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS failures FROM crime_info
UNION ALL
SELECT 'computed_region_awaf_s7ux' AS column_name, CAST(count(*) FILTER (WHERE computed_region_awaf_s7ux IS NULL) AS BIGINT) AS failures FROM crime_info
