-- The last row of each file and exact path.
SELECT * FROM ${keyed_locations}
WHERE file_key IS NOT NULL AND location_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_key, location_path ORDER BY row_seq DESC) = 1
