-- Articles numbered in source order.
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY row_no) AS document_id, row_no,
    concat(if(dataset = 'press', concat(title, chr(10), abstract, chr(10)), ''), full_text) AS text,
    coalesce(keywords, []) AS keyphrases
FROM article_rows
