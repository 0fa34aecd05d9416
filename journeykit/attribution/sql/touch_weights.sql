-- uses: weighted_touches
SELECT prospect_id, touch_seq, touch_date_key, channel_name, campaign_id, n AS total_touches,
       ft::DOUBLE AS weight_first_touch, lt::DOUBLE AS weight_last_touch,
       lin::DOUBLE AS weight_linear, pb::DOUBLE AS weight_position_based
FROM weighted_touches
