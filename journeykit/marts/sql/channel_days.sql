-- Spend and leads per day and channel.
-- uses: loaded_leads, loaded_spend, load_dim_channel
SELECT full_date, channel_name, channel_group, is_paid,
       coalesce(impressions, 0)::BIGINT AS impressions, coalesce(clicks, 0)::BIGINT AS clicks,
       coalesce(spend_inr, 0)::DECIMAL(18, 2) AS spend_inr,
       coalesce(leads, 0) AS leads_generated, coalesce(enrollments, 0)::BIGINT AS enrollments,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue_inr
FROM (SELECT spend_day AS full_date, channel_name, sum(impressions) AS impressions,
             sum(clicks) AS clicks, sum(spend_inr) AS spend_inr
      FROM loaded_spend GROUP BY ALL)
FULL JOIN (SELECT created_day AS full_date, channel_name, count(*) AS leads,
                  sum(converted_flag) AS enrollments, sum(commission_inr) AS revenue
           FROM loaded_leads GROUP BY ALL) USING (full_date, channel_name)
JOIN load_dim_channel USING (channel_name)
