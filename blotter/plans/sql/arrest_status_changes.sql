WITH {{versions}},
{{distinct_versions}},
per_id AS (
    SELECT id, min(updated_on) FILTER (WHERE arrest = false) AS first_false, min(date) AS first_date
    FROM distinct_versions GROUP BY id
),
later AS (
    SELECT v.id, v.updated_on, v.case_number, v.primary_type, p.first_date,
           row_number() OVER (PARTITION BY v.id ORDER BY v.updated_on) AS rn
    FROM distinct_versions v JOIN per_id p USING (id)
    WHERE p.first_false IS NOT NULL AND v.arrest = true AND v.updated_on > p.first_false
)
SELECT id AS crime_id, case_number, primary_type AS crime_type, updated_on AS arrest_recorded_at,
       CAST(floor((epoch_us(updated_on) - epoch_us(first_date)) / 1000000.0e0 / 86400.0e0) AS INTEGER) AS days_to_record
FROM later WHERE rn = 1
