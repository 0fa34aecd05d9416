-- Every touch row with its day, its channel and its cleaned campaign tag.
-- uses: calendar_days, source_channels, white_space
SELECT t.*, d.day AS touch_day, d.date_key AS touch_date_key, s.channel_name, s.is_paid,
       coalesce(nullif(trim(utm_campaign, (FROM white_space)), ''), '(unmapped)') AS campaign_tag
FROM touchpoints t
JOIN source_channels s ON s.utm_source IS NOT DISTINCT FROM t.utm_source
LEFT JOIN calendar_days d ON d.day_text = touch_date
