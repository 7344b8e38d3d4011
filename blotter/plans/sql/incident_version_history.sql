WITH {{versions}},
{{distinct_versions}}
SELECT id AS crime_id, updated_on AS valid_from,
       lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS valid_to,
       lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) IS NULL AS is_current,
       case_number, primary_type AS crime_type, description AS crime_description,
       district AS police_district, arrest AS is_arrest
FROM distinct_versions
