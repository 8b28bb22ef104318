-- The true numbers behind the estimated file counts.
SELECT CASE grouping(site_name, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain,
       site_name, week_start, count(*) AS location_rows, count(DISTINCT file_key) AS files
FROM (SELECT *, date_trunc('week', dump_date)::DATE AS week_start FROM ${keyed_locations} WHERE file_key IS NOT NULL)
LEFT JOIN capture_servers USING (server_id)
GROUP BY ROLLUP (site_name, week_start)
HAVING count(*) > 0
