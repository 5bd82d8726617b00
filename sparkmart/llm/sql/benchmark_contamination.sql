WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), numbered AS (
    SELECT is_item, id, len(words) AS n_words,
           generate_subscripts(words, 1) AS place,
           unnest([words[i : i + 12] FOR i IN range(1, len(words) + 1)]) AS ahead
    FROM texts
), windows AS (
    SELECT id AS item_id, ahead FROM numbered WHERE is_item AND len(ahead) = least(13, n_words)
), hits AS (
    SELECT d.id, w.item_id::VARCHAR AS item, unnest(range(d.place, d.place + len(w.ahead))) AS word
    FROM numbered d JOIN windows w ON d.ahead[1] = w.ahead[1] AND d.ahead[1 : len(w.ahead)] = w.ahead
    WHERE NOT d.is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
