WITH {{staged}},
{{district_days}},
series AS (SELECT * FROM filled WHERE day >= DATE '2026-01-01'),
sums AS (
    SELECT *,
           count(incidents) OVER w AS n,
           sum(incidents) OVER w AS s,
           sum(incidents * incidents) OVER w AS q
    FROM series
    WINDOW w AS (PARTITION BY police_district ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT police_district, day, incidents,
           CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS baseline_mean,
           sqrt(CAST(n * q - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) AS baseline_std
    FROM sums WHERE day >= DATE '2026-01-29'
)
SELECT police_district, day, incidents, baseline_mean, baseline_std,
       (incidents - baseline_mean) / baseline_std AS z_score
FROM scored
WHERE baseline_std > 0 AND (incidents - baseline_mean) / baseline_std >= 3
