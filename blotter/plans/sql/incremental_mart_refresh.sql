WITH {{prepared}},
{{delta}},
{{watermark}},
{{merge_changed}},
crime_info_new AS (SELECT * EXCLUDE (change) FROM merged),
staged_new AS (
    SELECT primary_type AS crime_type, CAST(year AS INTEGER) AS crime_year, coalesce(arrest, false) AS is_arrest
    FROM crime_info_new WHERE id IS NOT NULL
),
grouped AS (
    SELECT crime_year, crime_type, CAST(count(*) AS BIGINT) AS total_crimes,
           CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests
    FROM staged_new GROUP BY 1, 2
)
SELECT crime_year, crime_type, total_crimes, total_arrests,
       CAST(sign(total_arrests) * ((abs(total_arrests) * 20000 + total_crimes) // (2 * total_crimes)) AS DOUBLE) / 100 AS total_arrests_pct
FROM grouped
