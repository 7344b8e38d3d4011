WITH {{versions}},
{{distinct_versions}},
per_id AS (SELECT id, count(*) AS versions FROM distinct_versions GROUP BY id),
per_count AS (SELECT versions, count(*) AS incidents FROM per_id GROUP BY versions),
total AS (SELECT sum(incidents) AS n FROM per_count)
SELECT CAST(versions AS BIGINT) AS versions, CAST(incidents AS BIGINT) AS incidents,
       CAST(((incidents * 20000 + n) // (2 * n)) AS DOUBLE) / 100 AS share_pct
FROM per_count, total
