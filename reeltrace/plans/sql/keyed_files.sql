-- Every file row with the three keys by which it is matched.
SELECT *,
       trim(lower(file_id), ${white_space}) AS file_key,
       coalesce(trim(lower(file_name).replace('.mp4', '').replace('.mxf', '').replace('.mov', '')
                     .replace('.avi', '').replace('.riptmp', ''), ${white_space}), '') AS clean_name,
       nullif(regexp_extract(lower(file_name), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), '') AS file_guid
FROM result_files
