WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_offset DESC, attempt DESC) AS rn FROM feed_fetches
    ) WHERE rn = 1
),
records AS (SELECT run_id, count(*) AS n FROM crime_feed GROUP BY run_id)
SELECT l.run_id, l.page_offset AS last_page_offset, l.attempt AS last_attempt, l.status_code AS last_status,
       l.error AS last_error, CAST(coalesce(r.n, 0) AS BIGINT) AS records
FROM last l LEFT JOIN records r USING (run_id)
WHERE NOT coalesce(l.status_code = 200 AND l.rows_returned = 0, false)
