WITH {{staged}},
{{district_days}}
SELECT police_district, day, incidents FROM filled WHERE day >= DATE '2026-01-01'
