WITH usable AS (
    SELECT id, primary_type AS crime_type, CAST(date AS DATE) AS day,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM crime_info
    WHERE id IS NOT NULL AND date IS NOT NULL AND primary_type IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
pairs AS (
    SELECT a.crime_type, abs(a.day - b.day) // 7 AS lag_week
    FROM usable a JOIN usable b ON a.crime_type = b.crime_type AND a.id < b.id
    WHERE 2 * 6371000 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 200
),
every AS (
    SELECT crime_type, CAST(week AS INTEGER) AS lag_week
    FROM (SELECT DISTINCT crime_type FROM usable), range(26) AS weeks(week)
)
SELECT crime_type, lag_week, count(pairs.lag_week) AS pairs
FROM every LEFT JOIN pairs USING (crime_type, lag_week)
GROUP BY crime_type, lag_week
