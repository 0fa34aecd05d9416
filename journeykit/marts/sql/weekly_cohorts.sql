-- uses: cohort_members
SELECT year_num, week_start_date, if(age_days >= 60, 'MATURED', 'MATURING') AS cohort_status,
       count(*) AS cohort_leads, count(lag_days) AS enrollments,
       round(10000 * enrollments / cohort_leads) / 100 AS conversion_rate_pct,
       round(10 * sum(lag_days) / enrollments) / 10 AS avg_days_to_enroll,
       coalesce(sum(commission_inr), 0)::DECIMAL(18, 2) AS cohort_commission_inr,
       round(100 * cohort_commission_inr / cohort_leads) / 100 AS rev_per_lead_inr
FROM cohort_members
GROUP BY year_num, week_start_date, age_days
