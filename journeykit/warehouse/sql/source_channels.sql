-- The channel of every spelling of a source in the extracts, null included.
-- uses: white_space, usable_rules, load_dim_channel
SELECT s.utm_source, s.source_norm, c.channel_name, c.channel_group, c.is_paid,
       coalesce(r.utm_medium, 'other') AS utm_medium, r.record_no IS NOT NULL AS matched
FROM (
    SELECT utm_source, lower(trim(coalesce(utm_source, ''), (FROM white_space))) AS source_norm
    FROM (SELECT utm_source FROM crm_leads UNION SELECT utm_source FROM touchpoints)
) s
LEFT JOIN (
    FROM usable_rules QUALIFY row_number() OVER (PARTITION BY source_norm ORDER BY record_no) = 1
) r USING (source_norm)
JOIN load_dim_channel c ON c.channel_name = coalesce(r.channel_name, 'Other')
