WITH {{staged}},
grouped AS (
    SELECT crime_type, crime_description, CAST(count(*) AS BIGINT) AS total_crimes
    FROM staged WHERE crime_type IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY crime_type ORDER BY total_crimes DESC) AS INTEGER) AS rank FROM grouped
)
SELECT * FROM ranked WHERE rank <= 3
