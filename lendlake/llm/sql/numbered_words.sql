-- uses: document_words
SELECT doc_id, unnest(range(len(words))) AS position, unnest(words) AS word, len(words) AS n_words
FROM document_words
