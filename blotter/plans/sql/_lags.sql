lags AS (
    SELECT primary_type AS crime_type, (epoch_us(updated_on) - epoch_us(date)) / 1000000.0e0 / 86400.0e0 AS lag
    FROM crime_info
    WHERE id IS NOT NULL AND date IS NOT NULL AND updated_on IS NOT NULL
)
