-- Treebank tokens joined, with a blank wherever neither neighbour attaches to the other.
SELECT document_id,
    coalesce(list_aggregate([
        if(
            n = 1 OR list_contains(['(', '[', '{', '$', '#', '``'], present[n - 1])
                OR list_contains(['.', ',', ';', ':', '?', '!', '%', '...', ')', ']', '}'], present[n])
                OR list_contains(['''''', 'n''t', '''s', '''m', '''d', '''ll', '''re', '''ve'], present[n]),
            '', ' '
        ) || if(list_contains(['``', ''''''], present[n]), '"', present[n])
        FOR n IN generate_series(1, len(present))
    ], 'string_agg', ''), '') AS text,
    coalesce(keyphrases, []) AS keyphrases
FROM (SELECT *, [token FOR token IN tokens IF token <> ''] AS present FROM token_rows)
WHERE dataset = 'crowd' AND document_id IS NOT NULL AND tokens IS NOT NULL
