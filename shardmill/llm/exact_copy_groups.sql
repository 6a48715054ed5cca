SELECT doc_id,
    first(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    row_number() OVER by_preference = 1 AS kept,
    sha256(body) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body FROM documents)
WINDOW by_preference AS (PARTITION BY body ORDER BY length(coalesce(text, '')) DESC, doc_id)
