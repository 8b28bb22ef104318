-- What reeltrace.plans.capacity.directory_usage returns.
SELECT array_to_string(pieces[:depth], '/') AS dir_path, depth::INTEGER AS depth, count(*) AS copies,
       count(*) FILTER (depth = len(pieces)) AS direct_copies, count(DISTINCT file_key) AS files,
       sum(size_bytes) AS total_bytes
FROM (
    SELECT *, [piece FOR piece IN regexp_split_to_array(lower(location_path), '[\\/]')[:-2] IF piece <> ''] AS pieces,
           unnest(generate_series(1, len(pieces))) AS depth
    FROM ${current_copies}
)
GROUP BY 1, 2
