WITH {{staged}},
{{norm_staged}}
SELECT norm_location_type AS location_type, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests,
       CAST(count(*) FILTER (WHERE is_domestic) AS BIGINT) AS total_domestic_cases,
       CAST(count(DISTINCT location_type) AS BIGINT) AS spellings
FROM normed GROUP BY norm_location_type
