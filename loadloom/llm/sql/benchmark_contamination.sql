WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place : place + width - 1], ' '))) AS passage
    FROM items WHERE width > 0
), doc_words AS (
    SELECT doc_row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), doc_runs AS (
    SELECT doc_row, place, list(word) OVER (
        PARTITION BY doc_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM doc_words
), doc_windows AS (
    SELECT doc_row, place, width, array_to_string(run[1 : width], ' ') AS passage
    FROM doc_runs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
), hits AS (
    SELECT doc_row, item_id, unnest(range(place, place + width)) AS word_place
    FROM doc_windows JOIN item_windows USING (width, passage)
), totals AS (
    SELECT doc_row, count(DISTINCT word_place) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_row
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_row)
