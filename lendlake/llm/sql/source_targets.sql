-- uses: document_words
-- Filling the sources in the order in which they overflow, the level is the highest that any step reaches.
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM document_words
    GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM document_words JOIN sources ON document_words.source IS NOT DISTINCT FROM sources.source
