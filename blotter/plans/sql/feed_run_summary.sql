WITH received AS (
    SELECT run_id, count(*) AS records, count(DISTINCT id) AS distinct_ids, count(DISTINCT page_offset) AS pages,
           max(CASE WHEN regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) END) AS max_updated_on
    FROM crime_feed GROUP BY run_id
),
requested AS (
    SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed
    FROM feed_fetches GROUP BY run_id
)
SELECT coalesce(r.run_id, q.run_id) AS run_id,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records, CAST(coalesce(r.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(r.pages, 0) AS BIGINT) AS pages, CAST(coalesce(q.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(q.failed, 0) AS BIGINT) AS failed_requests, r.max_updated_on
FROM received r FULL OUTER JOIN requested q ON r.run_id = q.run_id
