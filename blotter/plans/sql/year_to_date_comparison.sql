WITH {{staged}},
latest AS (SELECT max(crime_date) AS d FROM staged),
spans AS (
    SELECT make_date(year(d), 1, 1) AS cur_start, d AS cur_end,
           make_date(year(d) - 1, 1, 1) AS prev_start, CAST(d - INTERVAL 1 YEAR AS DATE) AS prev_end
    FROM latest
),
g AS (
    SELECT s.crime_type,
           count(*) FILTER (WHERE s.crime_date BETWEEN p.cur_start AND p.cur_end) AS cur,
           count(*) FILTER (WHERE s.crime_date BETWEEN p.prev_start AND p.prev_end) AS prev
    FROM staged s, spans p
    WHERE s.crime_date BETWEEN p.cur_start AND p.cur_end OR s.crime_date BETWEEN p.prev_start AND p.prev_end
    GROUP BY s.crime_type
)
SELECT crime_type, CAST(cur AS BIGINT) AS ytd_current, CAST(prev AS BIGINT) AS ytd_previous,
       CAST(cur - prev AS BIGINT) AS change,
       CAST(sign(cur - prev) * ((abs(cur - prev) * 20000 + prev) // (2 * nullif(prev, 0))) AS DOUBLE) / 100 AS change_pct
FROM g
