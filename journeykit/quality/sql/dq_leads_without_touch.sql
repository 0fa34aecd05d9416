-- uses: loaded_touches
SELECT prospect_id, created_date_key, channel_name, converted_flag, commission_inr,
       (SELECT count(*) FROM touchpoints t WHERE t.prospect_id = l.prospect_id) AS raw_touch_rows
FROM loaded_leads l ANTI JOIN loaded_touches USING (prospect_id)
