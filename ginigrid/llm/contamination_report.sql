WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT text_no, id, is_item, len(words) AS n_words,
           generate_subscripts(words, 1) AS first, unnest(words) AS word
    FROM (SELECT *, row_number() OVER () AS text_no FROM split)
), runs AS (
    SELECT id, is_item, n_words, first, list(word) OVER (
        PARTITION BY text_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id, is_item, width, first, array_to_string(run[1:width], ' ') AS passage
    FROM runs JOIN widths ON width <= len(run)
    WHERE NOT is_item OR width = least(n_words, 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS position
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
