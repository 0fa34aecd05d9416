-- uses: channel_model_credit, load_dim_channel
SELECT *
FROM (SELECT channel_name, channel_group, is_paid,
             coalesce(spend, 0)::DECIMAL(18, 2) AS total_spend_inr,
             model, enrollments, revenue, cac, roas
      FROM channel_model_credit JOIN load_dim_channel USING (channel_name))
PIVOT (max(enrollments) AS enrollments, max(revenue) AS revenue, max(cac) AS cac, max(roas) AS roas
       FOR model IN ('ft', 'lt', 'lin', 'pb'))
