WITH {{staged}}
SELECT crime_id, case_number, crime_date, crime_year, CAST(year(crime_date) AS INTEGER) AS date_year
FROM staged
WHERE crime_year IS NOT NULL AND crime_date IS NOT NULL AND crime_year <> year(crime_date)
