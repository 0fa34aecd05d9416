WITH keyed AS (
    SELECT 'crm_leads' AS table_name, prospect_id AS a, '' AS b, t::VARCHAR AS whole FROM crm_leads t
    UNION ALL SELECT 'lead_profiles', prospect_id, '', t::VARCHAR FROM lead_profiles t
    UNION ALL SELECT 'touchpoints', prospect_id, touch_seq::VARCHAR, t::VARCHAR FROM touchpoints t
    UNION ALL SELECT 'ad_spend', campaign_id, spend_date, t::VARCHAR FROM ad_spend t
    UNION ALL SELECT 'campaign_master', campaign_id, '', t::VARCHAR FROM campaign_master t
    UNION ALL SELECT 'channel_map', source_raw, '', t::VARCHAR FROM channel_map t
), per_key AS (
    SELECT table_name, a IS NOT NULL AND b IS NOT NULL AS filled,
           count(*) AS n, count(DISTINCT whole) AS different
    FROM keyed GROUP BY table_name, a, b
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n - different), 0)::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (filled) AS distinct_keys,
       count(*) FILTER (filled AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (filled), 0) AS max_rows_per_key
FROM (SELECT unnest(['crm_leads', 'lead_profiles', 'touchpoints', 'ad_spend', 'campaign_master',
                     'channel_map']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
