-- uses: document_words, numbered_words
WITH triples AS (
    SELECT doc_id, position, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM numbered_words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
), judged AS (
    SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeated FROM triples
), repeats AS (
    SELECT doc_id, count(*) AS words_in_repeats
    FROM (FROM judged QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 2 PRECEDING))
    GROUP BY doc_id
), with_lines AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words_in_repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM with_lines LEFT JOIN repeats USING (doc_id)
