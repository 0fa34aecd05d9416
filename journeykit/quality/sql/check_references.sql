-- uses: calendar_days, load_dim_campaign, white_space
WITH prospect_values AS (
    SELECT 'touchpoints' AS table_name, 'prospect_id' AS column_name, prospect_id AS v FROM touchpoints
    UNION ALL SELECT 'lead_profiles', 'prospect_id', prospect_id FROM lead_profiles
), campaign_values AS (
    SELECT 'ad_spend', 'campaign_id', campaign_id AS v FROM ad_spend
    UNION ALL SELECT 'crm_leads', 'utm_campaign', nullif(trim(utm_campaign, (FROM white_space)), '')
              FROM crm_leads
    UNION ALL SELECT 'touchpoints', 'utm_campaign', nullif(trim(utm_campaign, (FROM white_space)), '')
              FROM touchpoints
), day_values AS (
    SELECT 'crm_leads', 'lead_created_date', lead_created_date AS v FROM crm_leads
    UNION ALL SELECT 'crm_leads', 'enrollment_date', enrollment_date FROM crm_leads
    UNION ALL SELECT 'touchpoints', 'touch_date', touch_date FROM touchpoints
    UNION ALL SELECT 'ad_spend', 'spend_date', spend_date FROM ad_spend
)
SELECT table_name, column_name, v AS missing_value, count(*) AS row_count
FROM (
    FROM prospect_values ANTI JOIN crm_leads ON v = prospect_id
    UNION ALL FROM campaign_values ANTI JOIN load_dim_campaign ON v = campaign_id
    UNION ALL FROM day_values ANTI JOIN calendar_days ON v = day_text
    UNION ALL SELECT 'crm_leads', 'max_stage_reached', max_stage_reached::VARCHAR
              FROM crm_leads WHERE max_stage_reached NOT BETWEEN 1 AND 5
)
WHERE v IS NOT NULL
GROUP BY ALL
