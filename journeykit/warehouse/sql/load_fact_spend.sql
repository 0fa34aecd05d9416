-- uses: loaded_spend
SELECT date_key, campaign_id, channel_name, impressions, clicks, spend_inr FROM loaded_spend
