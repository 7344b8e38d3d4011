WITH {{staged}},
counts AS (
    SELECT crime_year, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_lat, CAST(floor(longitude / 0.01) AS INTEGER) AS cell_lon,
           count(*) AS x
    FROM staged
    WHERE crime_year IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
),
filled AS (
    SELECT y.crime_year, c.cell_lat, c.cell_lon, coalesce(x, 0) AS x
    FROM (SELECT DISTINCT crime_year FROM counts) y
    CROSS JOIN (SELECT DISTINCT cell_lat, cell_lon FROM counts) c
    LEFT JOIN counts USING (crime_year, cell_lat, cell_lon)
),
yearly AS (
    SELECT crime_year, count(*) AS n, avg(x) AS m, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS s
    FROM filled GROUP BY crime_year
),
around AS (
    SELECT a.crime_year, a.cell_lat, a.cell_lon, any_value(a.x) AS x, count(*) AS k, sum(b.x) AS t
    FROM filled a
    JOIN filled b ON a.crime_year = b.crime_year AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
    GROUP BY a.crime_year, a.cell_lat, a.cell_lon
)
SELECT crime_year, cell_lat, cell_lon, CAST(x AS BIGINT) AS total_crimes,
       CASE WHEN n > 1 AND n > k THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS gi_z
FROM around JOIN yearly USING (crime_year)
