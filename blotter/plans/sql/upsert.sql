WITH {{prepared}},
{{delta}},
{{merge_all}}
SELECT * EXCLUDE (change) FROM merged
