WITH texts AS (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, w[i:i + 9] AS run
    FROM words, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS t(i) WHERE is_item AND len(w) > 0),
numbered AS (SELECT id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words WHERE NOT is_item),
ahead AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM numbered),
runs AS (SELECT id, place, ten[:n] AS run FROM ahead, (SELECT DISTINCT len(run) AS n FROM windows)),
hit_words AS (SELECT id, item_id, unnest(range(place, place + len(run))) AS place FROM runs JOIN windows USING (run)),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item
