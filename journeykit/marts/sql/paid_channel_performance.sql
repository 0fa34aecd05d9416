-- uses: channel_days
SELECT channel_name, channel_group,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(spend_inr)::DECIMAL(18, 2) AS total_spend, sum(leads_generated)::BIGINT AS total_leads,
       sum(enrollments)::BIGINT AS total_enrollments,
       sum(revenue_inr)::DECIMAL(18, 2) AS total_revenue,
       round(100 * total_spend / nullif(total_leads, 0)) / 100 AS blended_cpl,
       round(100 * total_spend / nullif(total_enrollments, 0)) / 100 AS blended_cac,
       round(10000 * total_revenue / nullif(100 * total_spend, 0)) / 100 AS blended_roas
FROM channel_days
WHERE is_paid = 1
GROUP BY channel_name, channel_group
