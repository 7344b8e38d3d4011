WITH numbered AS (
    SELECT coalesce(case_number, '') AS c, case_number IS NOT NULL AS has_c, coalesce(id, '') AS i, id IS NOT NULL AS has_i,
           row_number() OVER (ORDER BY case_number NULLS FIRST, id NULLS FIRST) - 1 AS n
    FROM crime_feed
    WHERE run_id < (SELECT max(run_id) FROM crime_feed)
),
starts AS (
    SELECT DISTINCT has_c, c, has_i, i FROM numbered WHERE n % 20000 = 0
)
SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat,
       district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude,
       computed_region_6mkv_f3dw, computed_region_vrxf_vc4k, computed_region_bdys_3d7i, computed_region_awaf_s7ux,
       location,
       greatest(0, (SELECT count(*) FROM starts
                    WHERE (starts.has_c, starts.c, starts.has_i, starts.i)
                       <= (f.case_number IS NOT NULL, coalesce(f.case_number, ''), f.id IS NOT NULL, coalesce(f.id, ''))) - 1)
           AS page_number
FROM crime_feed f
