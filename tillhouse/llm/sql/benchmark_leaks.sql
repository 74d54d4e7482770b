WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, hash(text) AS digest,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT side, id, digest,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM split
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY side, id, digest) AS size FROM shingles
)
SELECT doc.id AS doc_id, item.id AS item_id, item.size AS n_shingles, count(*) AS n_shared,
    count(*) / item.size AS containment
FROM sized doc JOIN sized item USING (shingle)
WHERE doc.side = 'document' AND item.side = 'item'
GROUP BY doc.id, doc.digest, item.id, item.digest, item.size
HAVING count(*) >= 0.8 * item.size
