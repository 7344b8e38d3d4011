WITH {{lags}}
SELECT crime_type, CAST(count(*) AS BIGINT) AS rows, avg(lag) AS avg_lag_days,
       min(lag) AS min_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY crime_type
