-- uses: loaded_touches
SELECT t.prospect_id, t.touch_seq, t.touch_date_key, t.channel_name, t.campaign_id,
       count(c.campaign_id) AS live_campaigns,
       coalesce(bool_or(c.campaign_id = t.campaign_id), false) AS own_is_live,
       if(count(c.campaign_id) = 1, min(c.campaign_id), NULL) AS sole_campaign_id
FROM loaded_touches t
LEFT JOIN load_dim_campaign c
       ON c.channel_name = t.channel_name
      AND t.touch_day BETWEEN c.start_date AND coalesce(c.end_date, DATE '2026-06-29')
WHERE t.is_paid = 1
GROUP BY ALL
