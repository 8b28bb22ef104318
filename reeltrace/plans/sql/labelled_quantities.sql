-- The rows of the caller's "quantities", with the labels of their size_bytes and duration_seconds.
SELECT *,
       CASE WHEN size_bytes = 0 THEN '0 GB'
            ELSE printf('%.2f GB', size_bytes / 1073741824).replace('.', ',').replace('-0,00', '0,00') END AS size_label,
       CASE WHEN hours > 0 THEN hours || if(hours = 1, ' hora', ' horas') || if(rest >= 60, ' e ' || rest // 60 || ' min', '')
            WHEN rest >= 60 THEN rest // 60 || ' min'
            ELSE rest || ' seg' END AS duration_label
FROM (
    SELECT *, round_even(duration_seconds, 0)::BIGINT AS whole, floor(whole / 3600)::BIGINT AS hours, whole - hours * 3600 AS rest
    FROM quantities
)
