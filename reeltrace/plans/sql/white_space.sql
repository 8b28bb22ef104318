-- The characters that are stripped from ids and names.
SELECT string_agg(chr(code::INTEGER), '')
FROM range(9, 12289) codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\t-\r\x1c-\x1f\x85\pZ]')
