-- Every spend row with its day, its campaign's channel and what, if anything, is wrong with it.
-- uses: calendar_days, load_dim_campaign
SELECT s.*, d.day AS spend_day, d.date_key, c.channel_name,
       ad_clicks AS clicks, cost_inr AS spend_inr,
       CASE WHEN d.day IS NULL THEN 'bad_date'
            WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
            WHEN (ad_clicks BETWEEN 0 AND impressions AND cost_inr >= 0) IS NOT TRUE THEN 'bad_measure'
       END AS fault
FROM ad_spend s
LEFT JOIN calendar_days d ON d.day_text = spend_date
LEFT JOIN load_dim_campaign c ON c.campaign_id = s.campaign_id
