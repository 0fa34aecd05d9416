-- uses: load_dim_channel
WITH kept AS (
    SELECT campaign_id, campaign_name, platform AS channel_name, objective,
           try_cast(regexp_extract(start_date, '^(19|[2-9]\d)\d\d-\d\d-\d\d$') AS DATE) AS start_date,
           try_cast(regexp_extract(end_date, '^(19|[2-9]\d)\d\d-\d\d-\d\d$') AS DATE) AS end_date
    FROM (FROM campaign_master
          QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY record_no) = 1)
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL
      AND platform IN (SELECT channel_name FROM load_dim_channel)
)
SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_key, *
FROM (
    FROM kept
    UNION ALL
    SELECT id, name, 'Other', NULL, NULL, NULL
    FROM (VALUES ('(unmapped)', 'Unmapped / missing campaign'),
                 ('(none)', 'Not a paid touch')) AS standing(id, name)
    WHERE id NOT IN (SELECT campaign_id FROM kept)
)
