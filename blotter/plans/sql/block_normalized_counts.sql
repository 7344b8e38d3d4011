WITH {{staged}},
{{norm_staged}}
SELECT norm_block AS block, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE is_arrest) AS BIGINT) AS total_arrests,
       CAST(count(DISTINCT incident_occured_block) AS BIGINT) AS spellings
FROM normed GROUP BY norm_block
