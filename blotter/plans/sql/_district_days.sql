districts AS (
    SELECT DISTINCT police_district FROM staged
    WHERE police_district IS NOT NULL AND crime_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-12-04', TIMESTAMP '2026-11-30', INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT police_district, crime_date AS day, count(*) AS n FROM staged GROUP BY 1, 2
),
filled AS (
    SELECT d.police_district, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
    FROM districts d CROSS JOIN days
    LEFT JOIN counts c ON c.police_district = d.police_district AND c.day = days.day
)
