-- uses: crm_defects, loaded_touches, loaded_spend
SELECT *, observed - expected AS difference, observed = expected AS agrees
FROM (
    SELECT 'leads' AS metric, count(DISTINCT prospect_id) AS expected,
           (SELECT count(*) FROM loaded_leads) AS observed
    FROM crm_leads
    UNION ALL
    SELECT 'touches', count(DISTINCT (prospect_id, touch_seq)), (SELECT count(*) FROM loaded_touches)
    FROM touchpoints WHERE prospect_id IS NOT NULL AND touch_seq IS NOT NULL
    UNION ALL
    SELECT 'spend_days', count(DISTINCT (campaign_id, spend_date)), (SELECT count(*) FROM loaded_spend)
    FROM ad_spend WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL
    UNION ALL
    SELECT 'enrollments', count(DISTINCT prospect_id),
           (SELECT count(*) FROM loaded_leads WHERE converted_flag = 1)
    FROM lead_profiles WHERE converted = 1
    UNION ALL
    SELECT 'missing_campaigns', value,
           (SELECT count(*) FROM loaded_leads WHERE campaign_id = '(unmapped)')
    FROM crm_defects WHERE metric = 'paid_leads_with_missing_campaign'
)
