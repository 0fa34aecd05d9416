-- uses: loaded_leads
SELECT prospect_id, created_date_key, enrollment_date_key,
       (created_day - enrollment_day)::INT AS days_early, commission_inr
FROM loaded_leads
WHERE days_early > 0
