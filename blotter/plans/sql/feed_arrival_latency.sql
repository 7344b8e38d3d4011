WITH parsed AS (
    SELECT run_id, fetched_at,
           CASE WHEN regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) END AS u
    FROM crime_feed
),
lat AS (SELECT run_id, (epoch_us(fetched_at) - epoch_us(u)) / 1000000.0e0 AS l FROM parsed WHERE u IS NOT NULL)
SELECT run_id, CAST(count(*) AS BIGINT) AS rows, min(l) AS min_latency_s, avg(l) AS avg_latency_s, max(l) AS max_latency_s
FROM lat GROUP BY run_id
