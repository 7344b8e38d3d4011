-- Every place is compared with every incident that lacks a valid area.
WITH {{staged}},
marked AS (
    SELECT crime_id, community_area, latitude, longitude,
        coalesce(community_area IN (SELECT area_number FROM community_areas), false) AS valid
    FROM staged
),
distances AS (
    SELECT p.latitude, p.longitude, v.community_area,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(v.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(v.latitude)) * pow(sin(radians(v.longitude - p.longitude) / 2), 2)
        ))) AS distance
    FROM (SELECT DISTINCT latitude, longitude FROM marked WHERE NOT valid) p, marked v
    WHERE v.valid AND v.latitude IS NOT NULL AND v.longitude IS NOT NULL
        AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
nearest AS (
    SELECT latitude, longitude, community_area, distance, count(*) AS incidents
    FROM (SELECT *, min(distance) OVER (PARTITION BY latitude, longitude) AS least_distance FROM distances)
    WHERE distance = least_distance
    GROUP BY ALL
),
filled AS (
    SELECT latitude, longitude, community_area, distance
    FROM nearest
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY incidents DESC, community_area) = 1
)
SELECT m.crime_id, m.community_area AS recorded_area, f.community_area AS filled_area,
    CAST(round(f.distance) AS BIGINT) AS distance_m
FROM marked m LEFT JOIN filled f ON m.latitude = f.latitude AND m.longitude = f.longitude
WHERE NOT m.valid
