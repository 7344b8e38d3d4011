WITH {{staged}},
{{norm_staged}},
grouped AS (
    SELECT crime_year, norm_block AS block, CAST(count(*) AS BIGINT) AS total_crimes
    FROM normed WHERE norm_block IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY crime_year ORDER BY total_crimes DESC) AS INTEGER) AS rank FROM grouped
)
SELECT * FROM ranked WHERE rank <= 10
