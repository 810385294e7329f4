-- The tags of each stored phrase, word by word.
WITH phrases AS (
    SELECT DISTINCT keyphrase AS phrase, regexp_extract_all(keyphrase, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS words
    FROM stored_keyphrases
    WHERE keyphrase IS NOT NULL
), tagged AS (
    SELECT phrase, string_agg(
        if(core = '', 'PUNCT', if(regexp_matches(token, '^[\pL\pM\pN]'), '', 'PUNCT') || coalesce(pos_tag, 'NOUN')
            || if(regexp_matches(token, '[\pL\pM\pN]$'), '', 'PUNCT')),
        '' ORDER BY place
    ) AS joined
    FROM (
        SELECT *, regexp_extract(token, '[\pL\pM\pN](.*[\pL\pM\pN])?') AS core
        FROM (SELECT phrase, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM phrases)
    ) LEFT JOIN word_model ON word = lower(core)
    GROUP BY phrase
)
SELECT phrase, coalesce(joined, '') AS tags,
    regexp_full_match(tags, 'PUNCT(PROPN|NOUN|NUM|PUNCT)+PUNCT|(PROPN|NOUN|NUM|ADJ|VERB)*(PROPN|NOUN|NUM)+')
        AS matches_pattern
FROM phrases LEFT JOIN tagged USING (phrase)
