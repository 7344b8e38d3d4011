WITH {{versions}},
runs AS (SELECT DISTINCT run_id AS after_run FROM crime_feed),
known AS (
    SELECT after_run, date, arrest, row_number() OVER (
        PARTITION BY after_run, id
        ORDER BY updated_on DESC, source DESC, run_id DESC NULLS LAST, page_offset DESC NULLS LAST, date DESC NULLS LAST, arrest DESC NULLS LAST) AS rn
    FROM runs JOIN versions ON run_id IS NULL OR run_id <= after_run
),
counts AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, after_run, count(*) AS n, count(*) FILTER (WHERE arrest) AS a
    FROM known WHERE rn = 1 AND date IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, r.after_run AS run_id, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents, CAST(coalesce(c.a, 0) AS BIGINT) AS arrests
FROM (SELECT DISTINCT month FROM counts) m CROSS JOIN runs r
LEFT JOIN counts c ON c.month = m.month AND c.after_run = r.after_run
