-- uses: weighted_touches
SELECT prospect_id, touch_seq, l.channel_name AS lead_channel, t.channel_name AS touch_channel,
       l.channel_name <> t.channel_name AS channel_differs,
       l.campaign_id IS DISTINCT FROM t.campaign_id AS campaign_differs,
       l.created_day <> t.touch_day AS day_differs
FROM loaded_leads l JOIN weighted_touches t USING (prospect_id)
WHERE t.lt = 1 AND (channel_differs OR campaign_differs OR day_differs)
