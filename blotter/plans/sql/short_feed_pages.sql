WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page_offset ORDER BY attempt DESC) AS rn FROM feed_fetches
    ) WHERE rn = 1 AND status_code = 200
),
pages AS (
    SELECT run_id, page_offset, rows_returned, page_limit,
           CAST(coalesce(sum(rows_returned) OVER (PARTITION BY run_id ORDER BY page_offset
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS BIGINT) AS later_rows
    FROM last
)
SELECT * FROM pages WHERE rows_returned < page_limit AND later_rows > 0
