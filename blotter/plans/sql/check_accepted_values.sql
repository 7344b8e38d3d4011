WITH {{staged}},
district_year AS (
    SELECT police_district, crime_year, count(*) AS n FROM staged GROUP BY 1, 2
),
area_type_year AS (
    SELECT community_area, crime_type, crime_year, count(*) AS n
    FROM staged WHERE community_area IS NOT NULL GROUP BY 1, 2, 3
),
district_ranks AS (
    SELECT * FROM (SELECT rank() OVER (PARTITION BY crime_year ORDER BY n DESC) AS r FROM district_year) WHERE r <= 10
),
hotspot_ranks AS (
    SELECT * FROM (SELECT rank() OVER (PARTITION BY crime_year ORDER BY n DESC) AS r FROM area_type_year) WHERE r <= 20
),
vals AS (
    SELECT 'stage_incidents' AS table_name, 'is_arrest' AS column_name, CAST(is_arrest AS VARCHAR) AS v FROM staged
    UNION ALL SELECT 'stage_incidents', 'is_domestic', CAST(is_domestic AS VARCHAR) FROM staged
    UNION ALL SELECT 'incident_facts', 'is_arrest', CAST(is_arrest AS VARCHAR) FROM staged
    UNION ALL SELECT 'incident_facts', 'is_domestic', CAST(is_domestic AS VARCHAR) FROM staged
    UNION ALL SELECT 'monthly_trend', 'crime_month', CAST(month(crime_date) AS VARCHAR) FROM staged WHERE crime_date IS NOT NULL
    UNION ALL SELECT 'top_districts', 'rank', CAST(r AS VARCHAR) FROM district_ranks
    UNION ALL SELECT 'hotspots', 'hotspot_rank', CAST(r AS VARCHAR) FROM hotspot_ranks
)
SELECT r.rule_id, r.table_name, r.column_name,
       CAST(count(DISTINCT v.v) FILTER (WHERE v.v IS NOT NULL AND NOT list_contains(r.accepted_values, v.v)) AS BIGINT) AS failures
FROM check_rules r
LEFT JOIN vals v ON v.table_name = r.table_name AND v.column_name = r.column_name
WHERE r.check_name = 'accepted_values'
GROUP BY r.rule_id, r.table_name, r.column_name
ORDER BY r.rule_id
