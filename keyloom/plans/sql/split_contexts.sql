-- The sentence-like units of every text object.
SELECT object_key, generate_subscripts(parts, 1)::INTEGER AS context_no,
    regexp_replace(unnest(parts), '\.$', '') AS context
FROM (
    SELECT object_key, [
        part FOR part IN flatten([
            regexp_split_to_array(line, '\.[\t-\r\x1c-\x20\x{85}\p{Z}]+')
            FOR line IN regexp_split_to_array(text, '[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]')
        ]) IF part <> ''
    ] AS parts
    FROM text_objects
)
