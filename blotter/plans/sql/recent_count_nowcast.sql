WITH records AS (
    SELECT id, strptime(CAST(run_id AS VARCHAR), '%Y%m%d')::DATE AS received,
           CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END::DATE AS day
    FROM crime_feed
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM crime_info WHERE id IS NOT NULL)
),
firsts AS (SELECT id, min(received) AS received FROM records GROUP BY id),
new AS (
    SELECT id, received, min(day) AS day FROM records JOIN firsts USING (id, received) GROUP BY id, received
),
span AS (
    SELECT min(strptime(CAST(run_id AS VARCHAR), '%Y%m%d'))::DATE AS first, max(strptime(CAST(run_id AS VARCHAR), '%Y%m%d'))::DATE AS last
    FROM crime_feed
),
days AS (
    SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, last FROM span
),
counted AS (
    SELECT d.day, last - d.day AS age, k,
           (SELECT count(*) FROM new WHERE new.day = d.day AND new.received <= d.day + CAST(k AS INTEGER)) AS n
    FROM days d CROSS JOIN range(0, 60) r(k)
),
factors AS (
    SELECT a.k, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS f
    FROM counted a JOIN counted b ON a.day = b.day AND b.k = a.k + 1
    WHERE a.age > a.k AND a.k < 30
    GROUP BY a.k
)
SELECT day, CAST(n AS BIGINT) AS reported,
       n * coalesce((SELECT product(f) FROM factors WHERE factors.k >= age), 1) AS expected
FROM counted WHERE k = age
