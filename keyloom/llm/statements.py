"""DuckDB reference queries over ``documents``, used to validate the training-data jobs on small datasets."""

DOCUMENT_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS content FROM placed
), repeats AS (
    SELECT doc_id, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT spot) AS repeated
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS spot FROM repeats) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR n_dup_lines > 5 OR word_chars > 15 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS size, avg(failed::INT) AS rate FROM measured WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread, avg(1 / size) OVER () AS noise FROM hosts
), verdicts AS (
    SELECT source, if(spread > 0 AND noise < 1, (spread / (mean * (1 - mean)) - noise) / (1 - noise), 0) AS correlation,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
        (rate * size + mean * strength) / (size + strength) AS shrunk,
        round(shrunk - 0.5, 9) > 0
            AND round(shrunk - sqrt(abs(shrunk * (1 - shrunk)) / (size + strength + 1)) - mean, 9) > 0 AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rejected IS NOT TRUE AS kept, round(shrunk, 9) AS host_failure_rate
FROM measured LEFT JOIN verdicts USING (source)
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH placed AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core FROM placed
), judged AS (
    SELECT *, core <> '' AND count(DISTINCT [source]) OVER (PARTITION BY core) >= 10 AS removed FROM trimmed
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''), NULL) AS text,
    count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
