WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
        regexp_extract_all(${lowered_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(
        [{'start': s, 'passage': array_to_string(words[s:s + width - 1], ' ')}
            FOR s IN generate_series(1, len(words) - width + 1)],
        recursive := true)
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hit_words AS (
    SELECT seen.doc_id, known.item_id::VARCHAR AS item,
        unnest(range(seen.start, seen.start + seen.width)) AS place
    FROM windows seen JOIN windows known USING (passage)
    WHERE seen.doc_id IS NOT NULL AND known.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
