distinct_versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, updated_on ORDER BY source DESC, run_id DESC NULLS LAST, page_offset DESC NULLS LAST, case_number DESC NULLS LAST, date DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST, location_description DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST, year DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, computed_region_awaf_s7ux DESC NULLS LAST) AS rn FROM versions
    ) WHERE rn = 1
)
