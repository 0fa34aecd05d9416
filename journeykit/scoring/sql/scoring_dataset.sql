-- uses: loaded_leads
SELECT prospect_id, record_no, lead_number, total_visits::DOUBLE AS total_visits,
       time_on_site_sec::DOUBLE AS time_on_site_sec, page_views_per_visit,
       coalesce(lead_origin, 'Unknown') AS lead_origin,
       coalesce(current_occupation, 'Unknown') AS current_occupation,
       coalesce(city, 'Unknown') AS city, coalesce(last_activity, 'Unknown') AS last_activity,
       channel_name, specialization, converted_flag
FROM loaded_leads
