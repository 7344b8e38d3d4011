WITH {{prepared}},
{{delta}},
{{watermark}},
{{merge_changed}}
SELECT 'full' AS mode, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_inserted, CAST(0 AS BIGINT) AS rows_updated FROM delta
UNION ALL
SELECT 'incremental',
       (SELECT CAST(count(*) AS BIGINT) FROM changed),
       CAST(count(*) FILTER (WHERE change = 'inserted') AS BIGINT),
       CAST(count(*) FILTER (WHERE change = 'updated') AS BIGINT)
FROM merged
