SELECT * REPLACE (
           nullif(prospect_id, '') AS prospect_id, nullif(lead_origin, '') AS lead_origin,
           nullif(lead_source, '') AS lead_source, nullif(last_activity, '') AS last_activity,
           nullif(specialization, '') AS specialization,
           nullif(current_occupation, '') AS current_occupation, nullif(city, '') AS city,
           if(isfinite(page_views_per_visit), page_views_per_visit, NULL) AS page_views_per_visit),
       coalesce(total_time_spent_on_website, 0) AS time_on_site_sec
FROM lead_profiles
