-- uses: load_dim_campaign
SELECT (SELECT coalesce(max(campaign_key), 0) FROM stored_campaigns)
           + row_number() OVER (ORDER BY campaign_id) AS campaign_key,
       campaign_id, NULL::BIGINT AS prior_key, campaign_name, channel_name, objective,
       start_date, end_date, 'inserted' AS merge_action
FROM load_dim_campaign ANTI JOIN stored_campaigns USING (campaign_id)
