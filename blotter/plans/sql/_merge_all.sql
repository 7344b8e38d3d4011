winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY updated_on DESC, id DESC NULLS LAST, date DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST, location_description DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST, year DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, computed_region_awaf_s7ux DESC NULLS LAST) AS rn
        FROM delta
        WHERE case_number IS NOT NULL AND updated_on IS NOT NULL
    ) WHERE rn = 1
),
kept AS (
    SELECT
        CASE WHEN w.updated_on > t.updated_on THEN w.id ELSE t.id END AS id,
        t.case_number,
        CASE WHEN w.updated_on > t.updated_on THEN w.date ELSE t.date END AS date,
        CASE WHEN w.updated_on > t.updated_on THEN w.block ELSE t.block END AS block,
        CASE WHEN w.updated_on > t.updated_on THEN w.iucr ELSE t.iucr END AS iucr,
        CASE WHEN w.updated_on > t.updated_on THEN w.primary_type ELSE t.primary_type END AS primary_type,
        CASE WHEN w.updated_on > t.updated_on THEN w.description ELSE t.description END AS description,
        CASE WHEN w.updated_on > t.updated_on THEN w.location_description ELSE t.location_description END AS location_description,
        CASE WHEN w.updated_on > t.updated_on THEN w.arrest ELSE t.arrest END AS arrest,
        CASE WHEN w.updated_on > t.updated_on THEN w.domestic ELSE t.domestic END AS domestic,
        CASE WHEN w.updated_on > t.updated_on THEN w.beat ELSE t.beat END AS beat,
        CASE WHEN w.updated_on > t.updated_on THEN w.district ELSE t.district END AS district,
        CASE WHEN w.updated_on > t.updated_on THEN w.ward ELSE t.ward END AS ward,
        CASE WHEN w.updated_on > t.updated_on THEN w.community_area ELSE t.community_area END AS community_area,
        CASE WHEN w.updated_on > t.updated_on THEN w.fbi_code ELSE t.fbi_code END AS fbi_code,
        CASE WHEN w.updated_on > t.updated_on THEN w.x_coordinate ELSE t.x_coordinate END AS x_coordinate,
        CASE WHEN w.updated_on > t.updated_on THEN w.y_coordinate ELSE t.y_coordinate END AS y_coordinate,
        CASE WHEN w.updated_on > t.updated_on THEN w.year ELSE t.year END AS year,
        CASE WHEN w.updated_on > t.updated_on THEN w.updated_on ELSE t.updated_on END AS updated_on,
        CASE WHEN w.updated_on > t.updated_on THEN w.latitude ELSE t.latitude END AS latitude,
        CASE WHEN w.updated_on > t.updated_on THEN w.longitude ELSE t.longitude END AS longitude,
        CASE WHEN w.updated_on > t.updated_on THEN w.computed_region_awaf_s7ux ELSE t.computed_region_awaf_s7ux END AS computed_region_awaf_s7ux,
        CASE WHEN w.updated_on > t.updated_on THEN 'updated' ELSE 'unchanged' END AS change
    FROM crime_info t LEFT JOIN winners w ON t.case_number = w.case_number
),
inserted AS (
    SELECT d.*, 'inserted' AS change FROM delta d
    WHERE NOT EXISTS (SELECT 1 FROM crime_info t WHERE t.case_number = d.case_number)
),
merged AS (
    SELECT * FROM kept UNION ALL SELECT * FROM inserted
)
