-- Every CRM row with its days, its channel and what, if anything, is wrong with its values.
-- uses: calendar_days, source_channels, white_space
SELECT r.*, s.channel_name, s.is_paid,
       coalesce(nullif(trim(utm_campaign, (FROM white_space)), ''), '(unmapped)') AS campaign_tag,
       c.day AS created_day, c.date_key AS created_date_key,
       e.day AS enrollment_day, e.date_key AS enrollment_date_key,
       max_stage_reached AS max_stage_key, (max_stage_reached = 5)::INT AS converted_flag,
       CASE WHEN c.day IS NULL THEN 'bad_date'
            WHEN coalesce(max_stage_reached, 0) NOT IN (1, 2, 3, 4, 5) THEN 'bad_stage'
            WHEN (max_stage_reached = 5) <> (e.day IS NOT NULL)
              OR (max_stage_reached = 5) <> (commission_inr IS NOT NULL) THEN 'enrollment_rule'
       END AS fault
FROM crm_leads r
JOIN source_channels s ON s.utm_source IS NOT DISTINCT FROM r.utm_source
LEFT JOIN calendar_days c ON c.day_text = lead_created_date
LEFT JOIN calendar_days e ON e.day_text = enrollment_date
