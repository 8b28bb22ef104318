-- What reeltrace.llm.decontamination.benchmark_contamination returns.
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, row_number() OVER () AS text_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
-- From every word of every text, the next thirteen words or as many as are left.
stretches AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW ahead AS (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
occurrences AS (
    SELECT found.doc_id, item.item_id, found.start, item.width
    FROM stretches found JOIN stretches item ON found.word = item.word AND starts_with(found.phrase, item.phrase)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL AND (item.width = 13 OR item.start = 1)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
