-- Every uploaded line with its unquoted fields, which are null unless it is a well-formed record.
SELECT file_name, line_no,
       CASE WHEN line_text <> ''
             AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
            THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)]
       END AS fields
FROM lead_file_lines
