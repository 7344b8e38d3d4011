WITH {{staged}},
{{norm_staged}},
per_day AS (
    SELECT norm_block AS block, crime_date AS window_end, count(*) AS n
    FROM normed WHERE norm_block IS NOT NULL AND crime_date IS NOT NULL GROUP BY 1, 2
),
rolled AS (
    SELECT *, sum(n) OVER (PARTITION BY block ORDER BY window_end RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS s
    FROM per_day
)
SELECT block, window_end, CAST(s AS BIGINT) AS incidents_7d FROM rolled WHERE s >= 5
