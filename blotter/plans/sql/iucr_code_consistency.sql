SELECT r.iucr, r.primary_type AS crime_type, r.description AS crime_description,
       CAST(count(*) AS BIGINT) AS rows,
       any_value(c.primary_type) AS expected_type, any_value(c.description) AS expected_description
FROM crime_info r JOIN iucr_codes c ON r.iucr = c.iucr
WHERE r.primary_type IS DISTINCT FROM c.primary_type OR r.description IS DISTINCT FROM c.description
GROUP BY r.iucr, r.primary_type, r.description
