WITH {{prepared}},
{{delta}},
{{watermark}},
{{merge_changed}},
new_rows AS (SELECT * EXCLUDE (change) FROM merged),
both_sides AS (
    SELECT *, 1 AS a, 0 AS b FROM crime_info
    UNION ALL
    SELECT *, 0 AS a, 1 AS b FROM new_rows
),
per_value AS (SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, computed_region_awaf_s7ux, sum(a) AS a, sum(b) AS b FROM both_sides GROUP BY ALL)
SELECT CAST(sum(a) AS BIGINT) AS old_rows, CAST(sum(b) AS BIGINT) AS new_rows,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS only_old, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS only_new,
       CAST(sum(least(a, b)) AS BIGINT) AS in_both
FROM per_value
