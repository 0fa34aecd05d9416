-- uses: weighted_touches, loaded_spend
SELECT channel_name, sum(ft)::BIGINT AS first_touch_enr, sum(lt)::BIGINT AS last_touch_enr,
       sum(1 / n) AS linear_enr, sum(revenue / n) AS linear_revenue, spend_inr,
       spend_inr / nullif(last_touch_enr, 0) AS cost_per_enr_last,
       spend_inr / linear_enr AS cost_per_enr_linear,
       linear_revenue / nullif(spend_inr, 0) AS roas_linear
FROM weighted_touches
JOIN (SELECT channel_name, sum(spend_inr)::DECIMAL(18, 2) AS spend_inr
      FROM loaded_spend GROUP BY ALL) USING (channel_name)
WHERE converted_flag = 1
GROUP BY channel_name, spend_inr
