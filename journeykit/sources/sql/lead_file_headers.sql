-- uses: lead_file_records
SELECT file_name,
       [regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR name IN coalesce(any_value(fields) FILTER (line_no = 1), [])] AS names,
       count(*) FILTER (line_no > 1) AS data_lines
FROM lead_file_records
GROUP BY file_name
