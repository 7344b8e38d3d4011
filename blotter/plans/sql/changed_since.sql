WITH {{prepared}},
{{watermark}}
SELECT prepared.* FROM prepared, newest
WHERE newest.watermark IS NULL OR prepared.updated_on >= newest.watermark
