delta AS (
    SELECT
        id,
        case_number,
        date,
        block,
        iucr,
        primary_type,
        description,
        location_description,
        CASE WHEN lower(arrest) = 'true' THEN true WHEN lower(arrest) = 'false' THEN false END AS arrest,
        CASE WHEN lower(domestic) = 'true' THEN true WHEN lower(domestic) = 'false' THEN false END AS domestic,
        beat,
        district,
        ward,
        community_area,
        fbi_code,
        x_coordinate,
        y_coordinate,
        year,
        updated_on,
        latitude,
        longitude,
        computed_region_awaf_s7ux
    FROM prepared
)
