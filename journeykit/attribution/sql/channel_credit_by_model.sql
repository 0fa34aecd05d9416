-- uses: channel_model_credit
SELECT channel_name,
       CASE model WHEN 'ft' THEN 'first_touch' WHEN 'lt' THEN 'last_touch'
                  WHEN 'lin' THEN 'linear' ELSE 'position_based' END AS model_name,
       leads AS credited_leads, enrollments AS credited_enrollments, revenue AS credited_revenue_inr,
       (revenue - max(revenue) FILTER (model = 'lt') OVER (PARTITION BY channel_name))
           ::DECIMAL(18, 2) AS shift_inr
FROM channel_model_credit
