-- uses: loaded_leads
SELECT record_no AS lead_key, prospect_id, record_no, lead_number, created_date_key, channel_name,
       campaign_id, specialization, lead_origin, current_occupation, city, last_activity,
       total_visits, time_on_site_sec, page_views_per_visit, max_stage_key, converted_flag,
       enrollment_date_key, commission_inr
FROM loaded_leads
