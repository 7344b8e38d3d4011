WITH {{prepared}},
{{delta}},
{{watermark}},
{{merge_changed}}
SELECT * EXCLUDE (change) FROM merged
