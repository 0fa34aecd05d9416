-- uses: inserted_campaigns
SELECT * FROM inserted_campaigns
UNION ALL BY NAME
SELECT *, campaign_key AS prior_key, 'kept' AS merge_action FROM stored_campaigns
