-- uses: weekly_cohorts
SELECT cohort_status, count(*) AS total_weeks, sum(cohort_leads)::BIGINT AS total_leads,
       sum(enrollments)::BIGINT AS total_enrollments,
       round(10000 * total_enrollments / total_leads) / 100 AS blended_conversion_pct,
       round(avg(round(10 * w.avg_days_to_enroll))) / 10 AS avg_days_to_enroll,
       sum(cohort_commission_inr)::DECIMAL(18, 2) AS total_commission_inr,
       round(100 * total_commission_inr / total_leads) / 100 AS avg_rev_per_lead
FROM weekly_cohorts w
GROUP BY cohort_status
