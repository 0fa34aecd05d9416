-- Ratios are scaled to whole numbers before they are divided, so that exact halves stay exact.
-- uses: channel_days
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       date_trunc('week', full_date)::DATE AS week_start_date,
       date_trunc('month', full_date)::DATE AS month_start_date,
       * EXCLUDE (full_date),
       round(100 * spend_inr / nullif(leads_generated, 0)) / 100 AS cpl_inr,
       round(100 * spend_inr / nullif(enrollments, 0)) / 100 AS cac_inr,
       round(1000000 * revenue_inr / nullif(100 * spend_inr, 0)) / 10000 AS roas
FROM channel_days
