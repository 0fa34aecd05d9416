-- uses: loaded_leads
SELECT prospect_id, row_number() OVER (ORDER BY created_day, record_no) AS row_position, record_no,
       created_date_key, channel_name, max_stage_key, enrollment_date_key, commission_inr
FROM loaded_leads
