WITH limits(table_name, column_name, low, high) AS (
    VALUES ('crm_leads', 'prospect_id', 0, 60),
           ('lead_profiles', 'lead_origin', 0, 50), ('lead_profiles', 'current_occupation', 0, 60),
           ('lead_profiles', 'city', 0, 60), ('lead_profiles', 'last_activity', 0, 80),
           ('lead_profiles', 'specialization', 0, 80), ('lead_profiles', 'converted', 0, 1),
           ('touchpoints', 'touch_seq', -99, 99),
           ('campaign_master', 'campaign_id', 0, 40), ('campaign_master', 'campaign_name', 0, 120),
           ('campaign_master', 'objective', 0, 30),
           ('channel_map', 'channel_name', 0, 50), ('channel_map', 'channel_group', 0, 30),
           ('channel_map', 'is_paid', 0, 1)
), sizes AS (
    SELECT 'prospect_id' AS column_name, length(prospect_id) AS size FROM crm_leads
    UNION ALL SELECT 'touch_seq', touch_seq FROM touchpoints
    UNION ALL
    FROM (SELECT length(COLUMNS('origin|occupation|city|activity|specialization')), converted
          FROM lead_profiles) UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT length(COLUMNS('campaign_|objective')) FROM campaign_master)
         UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT length(COLUMNS('channel_')), is_paid FROM channel_map)
         UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, l.column_name, count(s.column_name) - count(size) AS null_rows,
       count(*) FILTER (size < low OR size > high) AS violating_rows, max(size) AS max_size
FROM limits l LEFT JOIN sizes s ON s.column_name = l.column_name
GROUP BY ALL
