-- uses: white_space
WITH c AS (
    SELECT *, coalesce(nullif(lower(trim(utm_source, (FROM white_space))), ''), 'unknown') AS source
    FROM crm_leads WHERE prospect_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no) = 1
), p AS (
    SELECT *, coalesce(nullif(lower(trim(lead_source, (FROM white_space))), ''), 'unknown') AS source
    FROM lead_profiles WHERE prospect_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no) = 1
)
SELECT *
FROM (
    SELECT prospect_id,
           unnest(CASE WHEN p.record_no IS NULL THEN ['no_profile']
                       WHEN c.record_no IS NULL THEN ['no_crm']
                       ELSE [if(c.lead_number <> p.lead_number, 'lead_number', NULL),
                             if(converted = if(max_stage_reached = 5, 1, 0), NULL, 'label'),
                             if(c.source <> p.source, 'source', NULL)] END) AS issue,
           c.record_no AS crm_record_no, p.record_no AS profile_record_no
    FROM c FULL JOIN p USING (prospect_id)
)
WHERE issue IS NOT NULL
