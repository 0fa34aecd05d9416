-- uses: lead_file_headers
SELECT file_name, len(names)::INT AS column_count,
       coalesce(array_to_string(
           [name FOR name IN ['Prospect ID', 'Lead Number', 'Lead Source', 'Converted',
                              'Specialization', 'Total Time Spent on Website']
            IF NOT list_contains(names, name)], ','), '') AS missing_columns,
       missing_columns = '' AS accepted, data_lines
FROM lead_file_headers
