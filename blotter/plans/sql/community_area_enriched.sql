WITH {{staged}},
per_area AS (
    SELECT community_area, count(*) AS n, count(*) FILTER (WHERE is_arrest) AS a
    FROM staged GROUP BY community_area
)
SELECT c.area_number, c.area_name, c.side,
       CAST(coalesce(p.n, 0) AS BIGINT) AS total_crimes,
       CAST(coalesce(p.a, 0) AS BIGINT) AS total_arrests,
       coalesce(p.n, 0) / c.land_area_sq_km AS crimes_per_sq_km
FROM community_areas c LEFT JOIN per_area p ON c.area_number = p.community_area
