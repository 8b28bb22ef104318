-- Every location row with its file's key and all that follows from its path and size.
SELECT * EXCLUDE (number, pieces),
       CASE WHEN regexp_matches(path_key, 'mam|proxy|baixa|low') THEN 'BAIXA'
            WHEN regexp_matches(path_key, '(?s)alta|clean|master|mxf|mp4.*live|live.*mp4') THEN 'ALTA'
            ELSE 'OUTRA' END AS location_class,
       CASE WHEN isfinite(number) THEN number ELSE 0 END AS size_bytes,
       CASE [piece FOR piece IN pieces[:-2] IF piece IN ('ingest', 'clip', 'live')][1]
            WHEN 'ingest' THEN 'Ingest' WHEN 'clip' THEN 'Clip' WHEN 'live' THEN 'Live' ELSE 'OUTRA' END AS workflow,
       CASE WHEN path_key LIKE '%.mp4' THEN 'MP4' WHEN path_key LIKE '%.mxf' THEN 'MXF' ELSE 'OUTRA' END AS codec
FROM (
    SELECT *,
           trim(lower(file_id), ${white_space}) AS file_key,
           replace(trim(lower(location_path), ${white_space}), '/', '\') AS path_key,
           regexp_split_to_array(trim(lower(location_path), ${white_space}), '[\\/]') AS pieces,
           try_cast(regexp_extract(file_size, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)
                    AS DOUBLE) AS number
    FROM result_locations
)
