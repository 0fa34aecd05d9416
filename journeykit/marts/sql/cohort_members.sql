-- Every lead with its cohort, the cohort's age and its own days to enrollment.
-- uses: loaded_leads
SELECT year(created_day)::INT AS year_num, date_trunc('week', created_day)::DATE AS week_start_date,
       max(created_day) OVER () - date_trunc('week', created_day)::DATE AS age_days,
       enrollment_day - created_day AS lag_days, commission_inr
FROM loaded_leads
