WITH parsed AS (
    SELECT id, run_id, page_offset, district AS police_district,
           CASE WHEN regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) END AS u,
           CAST(CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM crime_feed
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY u DESC, run_id DESC, page_offset DESC, police_district DESC NULLS LAST, day DESC NULLS LAST) AS rn
        FROM parsed WHERE id IS NOT NULL AND u IS NOT NULL
    ) WHERE rn = 1
)
SELECT police_district, day, CAST(count(*) AS BIGINT) AS incidents FROM latest GROUP BY 1, 2
