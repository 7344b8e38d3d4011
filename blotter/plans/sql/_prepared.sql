prepared AS (
    SELECT
        id,
        case_number,
        CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date,
        block,
        iucr,
        primary_type,
        description,
        location_description,
        arrest,
        domestic,
        beat,
        district,
        ward,
        community_area,
        fbi_code,
        x_coordinate,
        y_coordinate,
        year,
        CASE WHEN regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) END AS updated_on,
        CASE WHEN regexp_matches(latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(latitude AS DOUBLE) END AS latitude,
        CASE WHEN regexp_matches(longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(longitude AS DOUBLE) END AS longitude,
        computed_region_awaf_s7ux
    FROM crime_feed
)
