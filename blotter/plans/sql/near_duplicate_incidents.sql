WITH base AS (
    SELECT id, upper(trim(regexp_replace(block, '\s+', ' ', 'g'))) AS block, primary_type AS crime_type, date
    FROM crime_info
    WHERE id IS NOT NULL AND date IS NOT NULL AND primary_type IS NOT NULL AND block IS NOT NULL
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.block, a.crime_type,
           CAST(floor(abs(epoch_us(a.date) - epoch_us(b.date)) / 60000000.0e0) AS INTEGER) AS minutes_apart
    FROM base a JOIN base b
      ON a.block = b.block AND a.crime_type = b.crime_type AND a.id < b.id
     AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 600000000
)
SELECT id_a, id_b, arg_min(block, minutes_apart) AS block, arg_min(crime_type, minutes_apart) AS crime_type,
       min(minutes_apart) AS minutes_apart
FROM pairs GROUP BY id_a, id_b
