-- What reeltrace.plans.copy_health.class_keyword_review returns.
SELECT file_key, location_path, location_class,
       CASE WHEN list_has_any(words, ['mam', 'proxy', 'baixa', 'low']) THEN 'BAIXA'
            WHEN list_has_any(words, ['alta', 'clean', 'master', 'mxf']) OR list_has_all(words, ['mp4', 'live']) THEN 'ALTA'
            ELSE 'OUTRA' END AS word_class
FROM (SELECT *, regexp_extract_all(lower(location_path), '[a-z0-9]+') AS words FROM ${current_copies})
WHERE word_class <> location_class
