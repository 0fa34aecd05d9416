-- Credit, acquisition cost and return on spend per channel and model.
-- uses: weighted_touches, loaded_spend
SELECT channel_name, model, spend,
       round(sum(weight), 2)::DOUBLE AS leads,
       round(sum(weight * converted_flag), 2)::DOUBLE AS enrollments,
       round(sum(weight * w.revenue), 2)::DECIMAL(18, 2) AS revenue,
       round(100000000 * spend / nullif(1000000 * sum(weight * converted_flag), 0)) / 100 AS cac,
       round(100000 * sum(weight * w.revenue) / nullif(100 * spend, 0)) / 1000 AS roas
FROM (UNPIVOT weighted_touches ON ft, lt, lin, pb INTO NAME model VALUE weight) w
LEFT JOIN (SELECT channel_name, sum(spend_inr) AS spend FROM loaded_spend GROUP BY ALL)
     USING (channel_name)
GROUP BY channel_name, model, spend
