WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths
    WHERE side = 'document' OR width = least(len(words), 5)
), wanted AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN wanted USING (shingle)
WHERE side = 'document'
GROUP BY id, item_id, item_shingles
HAVING 10 * count(*) >= 8 * item_shingles
