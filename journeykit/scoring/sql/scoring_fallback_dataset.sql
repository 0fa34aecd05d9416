SELECT DISTINCT record_no, prospect_id, lead_number,
       coalesce(total_visits, 0)::DOUBLE AS total_visits,
       coalesce(total_time_spent_on_website, 0)::DOUBLE AS time_on_site_sec,
       if(isfinite(page_views_per_visit), page_views_per_visit, 0) AS page_views_per_visit,
       coalesce(lead_origin, 'Unknown') AS lead_origin,
       coalesce(current_occupation, 'Unknown') AS current_occupation, city,
       coalesce(last_activity, 'Unknown') AS last_activity,
       coalesce(lead_source, 'Unknown') AS channel_name, specialization, converted AS converted_flag
FROM lead_profiles
WHERE converted IN (0, 1)
