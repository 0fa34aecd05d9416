-- uses: cohort_members
SELECT year_num, week_start_date, count(*) AS cohort_leads, count(lag_days) AS enrollments,
       count(*) FILTER (lag_days <= 30) AS enrolled_30,
       count(*) FILTER (lag_days <= 60) AS enrolled_60,
       count(*) FILTER (lag_days <= 90) AS enrolled_90,
       round(10000 * enrolled_30 / cohort_leads) / 100 AS pct_30,
       round(10000 * enrolled_60 / cohort_leads) / 100 AS pct_60,
       round(10000 * enrolled_90 / cohort_leads) / 100 AS pct_90,
       least(90, age_days // 30 * 30)::INT AS matured_days
FROM cohort_members
GROUP BY year_num, week_start_date, age_days
