WITH parsed AS (
    SELECT id, case_number, run_id,
           CASE WHEN regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) END AS updated_on
    FROM crime_feed
),
per_run AS (SELECT run_id, max(updated_on) AS m FROM parsed GROUP BY run_id),
cursors AS (
    SELECT r.run_id,
           CAST(strftime(greatest(
               (SELECT max(updated_on) FROM crime_info),
               (SELECT max(p.m) FROM per_run p WHERE p.run_id < r.run_id)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS cursor
    FROM per_run r
)
SELECT p.id, p.case_number, p.run_id, p.updated_on, c.cursor
FROM parsed p JOIN cursors c USING (run_id)
WHERE p.updated_on IS NOT NULL AND p.updated_on < c.cursor
