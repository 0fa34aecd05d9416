-- The first CRM record of every prospect, with the behaviour from its first profile.
-- uses: crm_rows, white_space
SELECT c.*, p.lead_origin, p.current_occupation, p.city, p.last_activity, p.total_visits,
       CASE WHEN trim(p.specialization, (FROM white_space)) NOT IN ('', 'Select', 'nan')
            THEN trim(p.specialization, (FROM white_space)) ELSE 'Unspecified' END AS specialization,
       coalesce(p.total_time_spent_on_website, 0) AS time_on_site_sec,
       if(isfinite(p.page_views_per_visit), p.page_views_per_visit, NULL) AS page_views_per_visit
FROM (FROM crm_rows QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no) = 1) c
LEFT JOIN (FROM lead_profiles
           QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY record_no) = 1) p
       ON p.prospect_id = c.prospect_id
WHERE c.prospect_id IS NOT NULL
