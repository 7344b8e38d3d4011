WITH {{versions}},
newest AS (
    SELECT TRY_CAST(year AS INTEGER) AS crime_year, primary_type AS crime_type, arrest, row_number() OVER (
        PARTITION BY id
        ORDER BY updated_on DESC, source DESC, run_id DESC NULLS LAST, page_offset DESC NULLS LAST, year DESC NULLS LAST, primary_type DESC NULLS LAST, arrest DESC NULLS LAST) AS rn
    FROM versions
),
counts AS (
    SELECT crime_year, crime_type, count(*) AS n, count(*) FILTER (WHERE arrest) AS a
    FROM newest WHERE rn = 1 GROUP BY 1, 2
)
SELECT crime_year, crime_type, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       floor((a * 20000 + n) / (2 * n)) / 100.0 AS total_arrests_pct
FROM counts
