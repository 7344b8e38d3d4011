SELECT case_number, CAST(count(DISTINCT id) AS BIGINT) AS id_count,
       list_sort(list_distinct(list(id) FILTER (WHERE id IS NOT NULL))) AS ids,
       CAST(count(*) AS BIGINT) AS rows
FROM crime_info WHERE case_number IS NOT NULL
GROUP BY case_number HAVING count(DISTINCT id) > 1
