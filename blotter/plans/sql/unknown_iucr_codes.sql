SELECT r.iucr, CAST(count(*) AS BIGINT) AS rows, min(r.date) AS first_date, max(r.date) AS last_date,
       list_sort(list_distinct(list(r.primary_type) FILTER (WHERE r.primary_type IS NOT NULL))) AS crime_types
FROM crime_info r
WHERE r.iucr IS NOT NULL AND r.iucr NOT IN (SELECT iucr FROM iucr_codes)
GROUP BY r.iucr
