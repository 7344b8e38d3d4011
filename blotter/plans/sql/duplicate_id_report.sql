SELECT id AS crime_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT case_number) AS BIGINT) AS case_numbers, max(updated_on) AS newest_updated_on
FROM crime_info WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
