-- uses: warehouse_load, dq_leads_without_touch, dq_enrolled_before_created, dq_first_touch_order
SELECT 'rows_' || metric AS check_name, value AS result_count, 'info' AS status
FROM warehouse_load WHERE metric LIKE 'dim_c%' OR metric LIKE 'fact_%'
UNION ALL
SELECT 'unmapped_campaign_leads', count(*), 'info' FROM loaded_leads WHERE campaign_id = '(unmapped)'
UNION ALL
SELECT name, offenders, if(offenders = 0, 'pass', 'fail')
FROM (
    SELECT 'duplicate_prospects' AS name, count(*) AS offenders
    FROM (SELECT 1 FROM loaded_leads GROUP BY prospect_id HAVING count(*) > 1)
    UNION ALL SELECT 'leads_without_touch', count(*) FROM dq_leads_without_touch
    UNION ALL SELECT 'enrolled_before_created', count(*) FROM dq_enrolled_before_created
    UNION ALL SELECT 'stage_out_of_range', count(*) FROM loaded_leads
              WHERE max_stage_key NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'clicks_over_impressions', count(*) FROM loaded_spend WHERE clicks > impressions
    UNION ALL SELECT 'first_touch_not_earliest', count(*) FROM dq_first_touch_order
)
