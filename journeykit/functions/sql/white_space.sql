-- All Unicode white space as one string: the separators and the white space controls.
SELECT string_agg(chr(code::INT), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x85]')
