-- uses: channel_days, loaded_touches
SELECT *, round(100 * touches / nullif(leads, 0)) / 100 AS avg_touches_per_lead
FROM (
    SELECT coalesce(sum(spend_inr), 0)::DECIMAL(18, 2) AS total_spend_inr,
           coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
           coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
           coalesce(sum(leads_generated), 0)::BIGINT AS leads,
           coalesce(sum(enrollments), 0)::BIGINT AS enrollments,
           coalesce(sum(revenue_inr), 0)::DECIMAL(18, 2) AS revenue_inr,
           (SELECT count(*) FROM loaded_touches) AS touches
    FROM channel_days
)
