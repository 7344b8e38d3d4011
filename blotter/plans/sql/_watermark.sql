newest AS (
    SELECT CAST(strftime(max(updated_on), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS watermark FROM crime_info
)
