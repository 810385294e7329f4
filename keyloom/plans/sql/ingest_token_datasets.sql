-- Token lists joined into texts.
SELECT dataset, document_id,
    if(dataset = 'indexed', replace(replace(joined, '-LRB-', '('), '-RRB-', ')'), joined) AS text,
    coalesce(keyphrases, []) AS keyphrases
FROM (SELECT *, coalesce(list_aggregate(tokens, 'string_agg', ' '), '') AS joined FROM token_rows)
WHERE dataset <> 'crowd' AND document_id IS NOT NULL AND tokens IS NOT NULL
