WITH {{prepared}},
{{delta}},
{{merge_all}},
upd AS (
    SELECT t.* FROM crime_info t JOIN winners w ON t.case_number = w.case_number WHERE w.updated_on > t.updated_on
),
log AS (
    SELECT t.case_number, t.id AS crime_id, 'id' AS column_name, CAST(t.id AS VARCHAR) AS old_value, CAST(w.id AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.id IS DISTINCT FROM w.id
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'date' AS column_name, strftime(t.date, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(w.date, '%Y-%m-%d %H:%M:%S') AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.date IS DISTINCT FROM w.date
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'block' AS column_name, CAST(t.block AS VARCHAR) AS old_value, CAST(w.block AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.block IS DISTINCT FROM w.block
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'iucr' AS column_name, CAST(t.iucr AS VARCHAR) AS old_value, CAST(w.iucr AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.iucr IS DISTINCT FROM w.iucr
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'primary_type' AS column_name, CAST(t.primary_type AS VARCHAR) AS old_value, CAST(w.primary_type AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.primary_type IS DISTINCT FROM w.primary_type
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'description' AS column_name, CAST(t.description AS VARCHAR) AS old_value, CAST(w.description AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.description IS DISTINCT FROM w.description
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'location_description' AS column_name, CAST(t.location_description AS VARCHAR) AS old_value, CAST(w.location_description AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.location_description IS DISTINCT FROM w.location_description
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'arrest' AS column_name, CAST(t.arrest AS VARCHAR) AS old_value, CAST(w.arrest AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.arrest IS DISTINCT FROM w.arrest
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'domestic' AS column_name, CAST(t.domestic AS VARCHAR) AS old_value, CAST(w.domestic AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.domestic IS DISTINCT FROM w.domestic
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'beat' AS column_name, CAST(t.beat AS VARCHAR) AS old_value, CAST(w.beat AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.beat IS DISTINCT FROM w.beat
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'district' AS column_name, CAST(t.district AS VARCHAR) AS old_value, CAST(w.district AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.district IS DISTINCT FROM w.district
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'ward' AS column_name, CAST(t.ward AS VARCHAR) AS old_value, CAST(w.ward AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.ward IS DISTINCT FROM w.ward
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'community_area' AS column_name, CAST(t.community_area AS VARCHAR) AS old_value, CAST(w.community_area AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.community_area IS DISTINCT FROM w.community_area
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'fbi_code' AS column_name, CAST(t.fbi_code AS VARCHAR) AS old_value, CAST(w.fbi_code AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.fbi_code IS DISTINCT FROM w.fbi_code
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'x_coordinate' AS column_name, CAST(t.x_coordinate AS VARCHAR) AS old_value, CAST(w.x_coordinate AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.x_coordinate IS DISTINCT FROM w.x_coordinate
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'y_coordinate' AS column_name, CAST(t.y_coordinate AS VARCHAR) AS old_value, CAST(w.y_coordinate AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.y_coordinate IS DISTINCT FROM w.y_coordinate
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'year' AS column_name, CAST(t.year AS VARCHAR) AS old_value, CAST(w.year AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.year IS DISTINCT FROM w.year
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'latitude' AS column_name, CASE WHEN isnan(t.latitude) THEN 'NaN' ELSE CAST(t.latitude AS VARCHAR) END AS old_value, CASE WHEN isnan(w.latitude) THEN 'NaN' ELSE CAST(w.latitude AS VARCHAR) END AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.latitude IS DISTINCT FROM w.latitude
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'longitude' AS column_name, CASE WHEN isnan(t.longitude) THEN 'NaN' ELSE CAST(t.longitude AS VARCHAR) END AS old_value, CASE WHEN isnan(w.longitude) THEN 'NaN' ELSE CAST(w.longitude AS VARCHAR) END AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.longitude IS DISTINCT FROM w.longitude
    UNION ALL
    SELECT t.case_number, t.id AS crime_id, 'computed_region_awaf_s7ux' AS column_name, CAST(t.computed_region_awaf_s7ux AS VARCHAR) AS old_value, CAST(w.computed_region_awaf_s7ux AS VARCHAR) AS new_value FROM upd t JOIN winners w ON t.case_number = w.case_number WHERE t.computed_region_awaf_s7ux IS DISTINCT FROM w.computed_region_awaf_s7ux
)
SELECT column_name, CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT case_number) AS BIGINT) AS incidents,
       CAST(((count(*) * 20000 + (SELECT count(*) FROM upd)) // (2 * (SELECT count(*) FROM upd))) AS DOUBLE) / 100 AS share_pct
FROM log GROUP BY column_name
