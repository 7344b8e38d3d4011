SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic,
       beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude,
       longitude, computed_region_6mkv_f3dw, computed_region_vrxf_vc4k, computed_region_bdys_3d7i,
       computed_region_awaf_s7ux, location,
       CAST(20000 * ((row_number() OVER (ORDER BY case_number ASC NULLS FIRST, id ASC NULLS FIRST) - 1) // 20000) AS BIGINT) AS page_offset
FROM crime_feed
