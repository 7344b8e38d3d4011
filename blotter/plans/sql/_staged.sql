staged AS (
    SELECT
        id AS crime_id,
        case_number,
        CAST(date AS DATE) AS crime_date,
        block AS incident_occured_block,
        iucr,
        primary_type AS crime_type,
        description AS crime_description,
        location_description AS location_type,
        coalesce(arrest, false) AS is_arrest,
        coalesce(domestic, false) AS is_domestic,
        beat,
        district AS police_district,
        ward,
        community_area,
        fbi_code,
        CAST(year AS INTEGER) AS crime_year,
        CAST(updated_on AS DATE) AS updated_on,
        CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
        CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
    FROM crime_info
    WHERE id IS NOT NULL
)
