-- uses: loaded_touches, loaded_spend
SELECT c.campaign_id, d.day AS flight_date, c.channel_name,
       (SELECT count(*) FROM loaded_touches t
        WHERE t.campaign_id = c.campaign_id AND t.touch_day = d.day) AS touches,
       s.campaign_id IS NOT NULL AS has_spend, coalesce(s.clicks, 0) AS clicks,
       coalesce(s.spend_inr, 0)::DECIMAL(12, 2) AS spend_inr
FROM load_dim_campaign c
JOIN calendar_days d ON d.day BETWEEN c.start_date AND coalesce(c.end_date, DATE '2026-06-29')
LEFT JOIN loaded_spend s ON s.campaign_id = c.campaign_id AND s.spend_day = d.day
