-- Bracket balance over every prefix of a phrase, and the pairing of its quotes.
WITH phrases AS (
    SELECT DISTINCT keyphrase AS phrase FROM stored_keyphrases WHERE keyphrase IS NOT NULL
), depths AS (
    SELECT phrase, [
        len(split(phrase[:n], pair[1])) - len(split(phrase[:n], pair[2])) FOR n IN generate_series(0, length(phrase))
    ] AS depth
    FROM (SELECT phrase, unnest(['()', '[]', '“”']) AS pair FROM phrases)
)
SELECT phrase, bool_and(list_min(depth) = 0 AND depth[-1] = 0) AS is_balanced,
    is_balanced AND len(split(phrase, '''')) % 2 = 1 AND len(split(phrase, '"')) % 2 = 1
        AND NOT regexp_matches(phrase, '(?s)."[\t-\r\x1c-\x20\x{85}\p{Z}]+".')
        AND NOT regexp_matches(phrase, '(?s).''[\t-\r\x1c-\x20\x{85}\p{Z}]+''.') AS is_wellformed
FROM depths
GROUP BY phrase
