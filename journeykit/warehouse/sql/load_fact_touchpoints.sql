-- uses: loaded_touches
SELECT record_no AS touchpoint_key, prospect_id, touch_seq, touch_date_key, channel_name, campaign_id
FROM loaded_touches
