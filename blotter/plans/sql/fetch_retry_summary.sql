SELECT run_id, page_offset, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(error) AS BIGINT) AS errors,
       arg_max(status_code, attempt) AS final_status,
       coalesce(arg_max(status_code, attempt) = 200, false) AS succeeded,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1000000.0e0 AS retry_seconds
FROM feed_fetches GROUP BY run_id, page_offset
