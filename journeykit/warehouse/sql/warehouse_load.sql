-- uses: crm_defects, load_dim_channel, load_dim_course, loaded_touches, loaded_spend
WITH pairs AS (SELECT DISTINCT prospect_id, touch_seq FROM touchpoints)
SELECT * FROM crm_defects
UNION ALL SELECT 'touchpoints_duplicate_rows_removed',
                 (SELECT count(*) FROM touchpoints) - count(*) FROM pairs
UNION ALL SELECT 'touchpoints_orphaned_prospect_id', count(*)
          FROM pairs ANTI JOIN loaded_leads USING (prospect_id)
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_stage', 5
UNION ALL SELECT 'dim_channel', count(*) FROM load_dim_channel
UNION ALL SELECT 'dim_course', count(*) FROM load_dim_course
UNION ALL SELECT 'dim_campaign', count(*) FROM load_dim_campaign
UNION ALL SELECT 'fact_leads', count(*) FROM loaded_leads
UNION ALL SELECT 'fact_touchpoints', count(*) FROM loaded_touches
UNION ALL SELECT 'fact_spend', count(*) FROM loaded_spend
