-- The non-blank lines of every file that is valid UTF-8, split into fields, with what its first line decides.
WITH texts AS (SELECT file_path, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS text FROM dump_files),
lines AS (
    SELECT file_path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(text, '\r\n|\n|\r') AS all_lines FROM texts)
),
split AS (
    SELECT *, string_split(line, '|') AS raw,
           ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A',
            '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS null_words
    FROM lines WHERE NOT regexp_full_match(line, '[ \t]*')
)
SELECT *, len(first(raw) OVER file) AS width,
       len(first(raw) OVER file) - list_contains(null_words, first(raw[-1]) OVER file)::INTEGER AS kept
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
