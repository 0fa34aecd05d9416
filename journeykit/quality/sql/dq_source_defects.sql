-- uses: crm_defects, source_channels
WITH untidy AS (SELECT utm_source FROM source_channels WHERE utm_source <> source_norm)
SELECT * FROM crm_defects
UNION ALL SELECT 'touchpoints_exact_duplicate_rows', count(*) - count(DISTINCT record_no)
          FROM touchpoints
UNION ALL SELECT 'ad_spend_exact_duplicate_rows', count(*) - count(DISTINCT record_no)
          FROM ad_spend
UNION ALL SELECT 'crm_utm_source_case_whitespace', count(DISTINCT record_no)
          FROM crm_leads SEMI JOIN untidy USING (utm_source)
UNION ALL SELECT 'touchpoints_utm_source_case_whitespace', count(DISTINCT record_no)
          FROM touchpoints SEMI JOIN untidy USING (utm_source)
