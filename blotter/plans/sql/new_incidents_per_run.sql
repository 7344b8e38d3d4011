WITH pairs AS (SELECT DISTINCT run_id, id FROM crime_feed WHERE id IS NOT NULL),
first_run AS (SELECT id, min(run_id) AS fr FROM pairs GROUP BY id),
raw_ids AS (SELECT DISTINCT id FROM crime_info WHERE id IS NOT NULL),
tagged AS (
    SELECT p.run_id, p.id, (p.run_id = f.fr AND r.id IS NULL) AS is_new
    FROM pairs p JOIN first_run f USING (id) LEFT JOIN raw_ids r USING (id)
),
ids AS (SELECT run_id, count(*) FILTER (WHERE is_new) AS n, count(*) FILTER (WHERE NOT is_new) AS k FROM tagged GROUP BY run_id),
rows_ AS (SELECT run_id, count(*) AS records, count(*) FILTER (WHERE id IS NULL) AS nulls FROM crime_feed GROUP BY run_id)
SELECT r.run_id, CAST(r.records AS BIGINT) AS records, CAST(coalesce(i.n, 0) AS BIGINT) AS new_ids,
       CAST(coalesce(i.k, 0) AS BIGINT) AS known_ids, CAST(r.nulls AS BIGINT) AS null_ids
FROM rows_ r LEFT JOIN ids i USING (run_id)
