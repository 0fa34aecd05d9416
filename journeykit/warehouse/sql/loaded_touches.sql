-- uses: prospect_touches, loaded_leads, load_dim_campaign
SELECT t.*, d.campaign_id, l.converted_flag, coalesce(l.commission_inr, 0) AS revenue
FROM prospect_touches t
JOIN loaded_leads l USING (prospect_id)
LEFT JOIN load_dim_campaign d ON d.campaign_id = t.campaign_tag
