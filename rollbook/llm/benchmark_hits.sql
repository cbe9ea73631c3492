WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
item_windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i : i + 9], ' ')
                FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM words WHERE doc_id IS NULL AND len(words) > 0
),
doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM words, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM doc_windows JOIN item_windows USING (width, phrase))
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
