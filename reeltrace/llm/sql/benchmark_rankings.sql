-- What reeltrace.llm.ranked_search.benchmark_rankings returns, by scoring every document for every item.
WITH terms AS MATERIALIZED (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, item_id,
               unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    )
    GROUP BY ALL
),
postings AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY doc_id) AS doc_terms,
           count(DISTINCT doc_id) OVER () AS all_docs, sum(tf) OVER () AS all_terms
    FROM terms WHERE doc_id IS NOT NULL
),
scores AS (
    SELECT item_id, postings.doc_id,
           sum(floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 20 * (50 + 50 * doc_terms * all_docs // all_terms)))
           )::BIGINT AS score
    FROM postings JOIN terms USING (term) WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
