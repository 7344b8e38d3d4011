WITH {{staged}},
{{district_days}},
rolled AS (
    SELECT *, sum(incidents) OVER (PARTITION BY police_district ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS s
    FROM filled
)
SELECT police_district, day, incidents, CAST(s AS BIGINT) AS incidents_28d FROM rolled WHERE day >= DATE '2026-01-01'
