WITH {{prepared}}
SELECT * FROM prepared
