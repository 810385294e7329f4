-- The lines of each readable key file that have at least two words.
SELECT file_path[6:-5] AS document_id, [
    line FOR line IN regexp_split_to_array(content, '[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]')
    IF len(regexp_extract_all(line, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) > 1
] AS keyphrases
FROM (SELECT file_path, try(decode(file_bytes)) AS content FROM dataset_files)
WHERE regexp_full_match(file_path, 'keys/[^/]+\.key') AND content IS NOT NULL
