WITH {{prepared}},
{{delta}}
SELECT * FROM delta
