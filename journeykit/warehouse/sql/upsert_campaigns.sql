-- uses: inserted_campaigns
SELECT * FROM inserted_campaigns
UNION ALL BY NAME
SELECT *, campaign_key AS prior_key, 'absent' AS merge_action
FROM stored_campaigns ANTI JOIN load_dim_campaign USING (campaign_id)
UNION ALL BY NAME
SELECT n.* REPLACE (s.campaign_key AS campaign_key), s.campaign_key AS prior_key,
       if((s.campaign_name, s.channel_name, s.objective, s.start_date, s.end_date) IS DISTINCT FROM
          (n.campaign_name, n.channel_name, n.objective, n.start_date, n.end_date),
          'updated', 'unchanged') AS merge_action
FROM stored_campaigns s JOIN load_dim_campaign n ON n.campaign_id = s.campaign_id
