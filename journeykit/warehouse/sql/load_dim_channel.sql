-- uses: usable_rules
SELECT row_number() OVER (ORDER BY channel_name) AS channel_key, *
FROM (
    SELECT channel_name, channel_group, is_paid, source_raw AS first_source
    FROM usable_rules
    QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY record_no) = 1
    UNION ALL
    SELECT 'Other', 'Other', 0, NULL WHERE 'Other' NOT IN (SELECT channel_name FROM usable_rules)
)
