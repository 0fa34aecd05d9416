-- uses: usable_rules, load_dim_channel
SELECT 'unusable_rule' AS finding, record_no, source_raw AS subject
FROM channel_map ANTI JOIN usable_rules USING (record_no)
UNION
SELECT 'source_conflict', record_no, source_raw
FROM usable_rules
QUALIFY channel_name <> first(channel_name) OVER (PARTITION BY source_norm ORDER BY record_no)
UNION
SELECT 'channel_conflict', record_no, source_raw
FROM usable_rules ANTI JOIN load_dim_channel USING (channel_name, channel_group, is_paid)
UNION
SELECT 'unknown_platform', record_no, platform
FROM campaign_master ANTI JOIN load_dim_channel ON platform = channel_name
UNION
SELECT 'no_fallback', 0, 'Other' WHERE 'Other' NOT IN (SELECT channel_name FROM usable_rules)
