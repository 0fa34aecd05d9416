-- uses: weighted_touches, loaded_spend
WITH events AS (
    SELECT campaign_id, 1 AS touch, converted_flag, revenue AS earned, 0 AS cost, ft, lt, lin, pb
    FROM weighted_touches
    UNION ALL
    SELECT campaign_id, 0, 0, 0, spend_inr, 0, 0, 0, 0 FROM loaded_spend
), per_model AS (
    SELECT campaign_id, channel_name, sum(touch)::BIGINT AS touches,
           sum(cost)::DECIMAL(18, 2) AS spend_inr, model,
           round(sum(weight * converted_flag), 2)::DOUBLE AS enrollments,
           round(sum(weight * earned), 2)::DECIMAL(18, 2) AS revenue,
           round(100000 * sum(weight * earned) / nullif(100 * sum(cost), 0)) / 1000 AS roas
    FROM (UNPIVOT events ON ft, lt, lin, pb INTO NAME model VALUE weight)
    JOIN load_dim_campaign USING (campaign_id)
    GROUP BY campaign_id, channel_name, model
)
SELECT *
FROM per_model
PIVOT (max(enrollments) AS enrollments, max(revenue) AS revenue, max(roas) AS roas
       FOR model IN ('ft', 'lt', 'lin', 'pb'))
