-- uses: check_lead_file_headers
WITH lines AS (
    SELECT file_name, line_no, names,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
            FOR field IN fields] AS f
    FROM lead_file_records
    JOIN lead_file_headers USING (file_name)
    JOIN check_lead_file_headers USING (file_name)
    WHERE accepted AND line_no > 1 AND len(fields) = column_count
), typed AS (
    SELECT *, [regexp_extract(field, '^-?\d+$') FOR field IN f] AS whole FROM lines
)
SELECT file_name, line_no,
       f[list_position(names, 'Prospect ID')] AS prospect_id,
       try_cast(whole[list_position(names, 'Lead Number')] AS BIGINT) AS lead_number,
       f[list_position(names, 'Lead Origin')] AS lead_origin,
       f[list_position(names, 'Lead Source')] AS lead_source,
       try_cast(whole[list_position(names, 'Converted')] AS INT) AS converted,
       try_cast(whole[list_position(names, 'TotalVisits')] AS BIGINT) AS total_visits,
       try_cast(whole[list_position(names, 'Total Time Spent on Website')] AS BIGINT)
           AS total_time_spent_on_website,
       try_cast(regexp_extract(f[list_position(names, 'Page Views Per Visit')], '^-?\d+(\.\d+)?$')
                AS DOUBLE) AS page_views_per_visit,
       f[list_position(names, 'Last Activity')] AS last_activity,
       f[list_position(names, 'Specialization')] AS specialization,
       f[list_position(names, 'What is your current occupation')] AS current_occupation,
       f[list_position(names, 'City')] AS city
FROM typed
