-- The rows of the caller's "new_report" that its "old_report" lacks or has otherwise.
SELECT n.id,
       n.nome_do_arquivo,
       [name FOR name IN [
           if(o.nome_do_arquivo IS DISTINCT FROM n.nome_do_arquivo, 'nome_do_arquivo', NULL),
           if(o.local_alta_qualidade IS DISTINCT FROM n.local_alta_qualidade, 'local_alta_qualidade', NULL),
           if(o.local_baixa_qualidade IS DISTINCT FROM n.local_baixa_qualidade, 'local_baixa_qualidade', NULL),
           if(o.tamanho <> n.tamanho, 'tamanho', NULL),
           if(o.duracao <> n.duracao, 'duracao', NULL),
           if(o.status <> n.status, 'status', NULL)
       ] IF name IS NOT NULL AND o.status IS NOT NULL] AS changed_columns,
       o.status AS old_status,
       n.status AS new_status
FROM new_report n
LEFT JOIN old_report o ON o.id IS NOT DISTINCT FROM n.id
WHERE o.status IS NULL OR len(changed_columns) > 0
